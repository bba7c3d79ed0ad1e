-- uses: service_entries, pharmacy_ledger
WITH recredited AS (
    SELECT * EXCLUDE (treating_doctor_id, treating_doctor)
        REPLACE (treating_doctor_id AS performing_doctor_id, treating_doctor AS performing_doctor)
    FROM service_entries
)
SELECT l.* EXCLUDE (referrer_code), a.sales_owner
FROM (FROM recredited UNION ALL FROM pharmacy_ledger) l
LEFT JOIN sales_assignments a
    ON a.referrer_code = l.referrer_code AND a.referrer_group = l.referrer_group
    AND a.valid_from <= l.admission_day AND l.admission_day <= coalesce(a.valid_to, DATE 'infinity')
WHERE year(l.admission_day) = 2025
