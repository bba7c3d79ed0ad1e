-- uses: pharmacy_sales, encounter_profile, encounter_specialty, first_treatment_per_chart, referrers
SELECT
    l.admission_day,
    l.service_day,
    if(l.cashed_at::DATE = DATE '0001-01-01', l.finished_at, l.cashed_at)::DATE AS discharge_day,
    l.care_type,
    'THUOC' AS item_class,
    coalesce(p.patient_payer, 'DV') AS patient_payer,
    if(l.retail, 'THUOCLE', if(desk.encounter_id IS NULL, 'DTB', 'KCB')) AS visit_kind,
    nullif(l.encounter_id, 0) AS encounter_id,
    p.patient_code, p.patient_name, p.birth_year,
    coalesce(p.gender, 'Nam') AS gender,
    p.phone,
    coalesce(p.address, '') AS address,
    coalesce(r.referrer_group, 'Tự đến') AS referrer_group,
    coalesce(r.referrer_name, 'Tự đến') AS referrer_name,
    f.* EXCLUDE (chart_id, treatment_id),
    l.item_code,
    l.item_name,
    'DV' AS line_payer,
    'THUOC' AS subgroup_code, 'THUOC' AS subgroup_name, 'THUOC' AS group_code,
    l.amount::DOUBLE AS revenue, 0::DOUBLE AS discount, l.amount::DOUBLE AS total,
    0::DOUBLE AS insurer_pay, 0::DOUBLE AS co_pay, l.amount::DOUBLE AS self_pay,
    if(e.approved_flag = 1, 'Đã nộp', 'Chưa nộp') AS paid_status,
    coalesce(s.pharmacy_specialty, 'Đa Khoa') AS specialty,
    NULL::VARCHAR AS discount_reason,
    r.referrer_code
FROM pharmacy_sales l
LEFT JOIN encounters e USING (encounter_id)
LEFT JOIN encounter_profile p USING (encounter_id)
LEFT JOIN encounter_specialty s USING (encounter_id)
LEFT JOIN referrers r USING (referrer_id)
LEFT JOIN treatments t USING (treatment_id)
LEFT JOIN first_treatment_per_chart f ON f.chart_id = t.chart_id
LEFT JOIN receptions desk ON desk.encounter_id = l.encounter_id AND desk.received_at::DATE = l.cashed_at::DATE
