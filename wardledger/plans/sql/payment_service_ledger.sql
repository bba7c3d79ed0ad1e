-- uses: billable_lines, referrers
SELECT
    e.admitted_at::DATE AS admission_day,
    nullif(nullif(e.discharged_at::DATE, DATE '0001-01-01'), DATE '2001-01-01') AS discharge_day,
    l.performed_at::DATE AS service_day,
    nullif(nullif(e.approved_at::DATE, DATE '0001-01-01'), DATE '2001-01-01') AS approval_day,
    e.encounter_id, e.patient_code, e.patient_name, e.birth_year,
    coalesce(r.referrer_name, 'TỰ ĐẾN') AS referrer_name,
    coalesce(r.referrer_group, 'TỰ ĐẾN') AS referrer_group,
    if(l.group_id IN (7, 8), 'THUOC', 'DVKT') AS item_class,
    if(e.encounter_type = 1, 'Ngoại trú', 'Nội trú') AS care_type,
    if(e.encounter_type = 2, 'Nội trú', if(digestive.encounter_id IS NULL, 'Đa Khoa', 'Tiêu hóa')) AS specialty,
    r.referrer_code,
    (l.total - l.other_funding)::DECIMAL(38, 4) AS revenue,
    l.insurer_pay::DECIMAL(38, 4) AS insurer_pay
FROM billable_lines l
JOIN encounters e USING (encounter_id)
LEFT JOIN (
    SELECT DISTINCT encounter_id FROM service_lines
    WHERE list_has_any([room_id, performing_room_id], [65, 110, 270, 271, 272])
) digestive USING (encounter_id)
LEFT JOIN referrers r ON r.referrer_id = l.referrer_id
LEFT JOIN receptions desk ON desk.encounter_id = l.encounter_id AND desk.received_at::DATE = l.performed_at::DATE
