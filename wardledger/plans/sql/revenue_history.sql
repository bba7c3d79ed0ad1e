-- uses: service_ledger, pharmacy_ledger
SELECT l.* EXCLUDE (referrer_code), a.sales_owner
FROM (FROM service_ledger UNION ALL FROM pharmacy_ledger) l
LEFT JOIN sales_assignments a
    ON a.referrer_code = l.referrer_code AND a.referrer_group = l.referrer_group
    AND a.valid_from <= l.admission_day AND l.admission_day <= coalesce(a.valid_to, DATE 'infinity')
