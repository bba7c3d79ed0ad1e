-- uses: pharmacy_sales, pharmacy_dates, referrers
SELECT
    l.admission_day, d.discharge_day, l.service_day, d.approval_day,
    nullif(l.encounter_id, 0) AS encounter_id,
    e.patient_code, e.patient_name, e.birth_year,
    coalesce(r.referrer_name, 'TỰ ĐẾN') AS referrer_name,
    coalesce(r.referrer_group, 'TỰ ĐẾN') AS referrer_group,
    'THUOCKEDON' AS item_class,
    l.care_type,
    if(e.encounter_type = 2, 'Nội trú', if(digestive.encounter_id IS NULL, 'Đa Khoa', 'Tiêu hóa')) AS specialty,
    r.referrer_code,
    l.amount AS revenue,
    0::DECIMAL(38, 4) AS insurer_pay
FROM pharmacy_sales l
JOIN pharmacy_dates d USING (bill_id)
LEFT JOIN encounters e USING (encounter_id)
LEFT JOIN (
    SELECT DISTINCT encounter_id FROM pharmacy_bills
    WHERE list_has_any([room_id, performing_room_id], [65, 110, 270, 271, 272])
) digestive USING (encounter_id)
LEFT JOIN referrers r USING (referrer_id)
LEFT JOIN receptions desk ON desk.encounter_id = l.encounter_id AND desk.received_at::DATE = l.cashed_at::DATE
