-- uses: discounted_lines, encounter_profile, encounter_specialty, first_treatment_per_chart, referrers
SELECT
    p.admission_day,
    l.performed_at::DATE AS service_day,
    p.discharge_day,
    p.care_type,
    if(l.group_id IN (7, 8), 'THUOC', 'DVKT') AS item_class,
    p.patient_payer,
    if(desk.encounter_id IS NULL, 'DTB', 'KCB') AS visit_kind,
    l.encounter_id, p.patient_code, p.patient_name, p.birth_year, p.gender, p.phone, p.address,
    coalesce(r.referrer_group, 'TỰ ĐẾN') AS referrer_group,
    coalesce(r.referrer_name, 'Tự đến') AS referrer_name,
    t.ordering_department,
    t.ordering_room,
    (SELECT entry_name FROM lookups WHERE kind = 'department' AND entry_id = l.performing_department_id)
        AS performing_department,
    (SELECT entry_name FROM lookups WHERE kind = 'room' AND entry_id = l.performing_room_id) AS performing_room,
    t.ordering_doctor_id,
    t.ordering_doctor,
    l.performer_id AS performing_doctor_id,
    (SELECT entry_name FROM lookups WHERE kind = 'staff' AND entry_id = l.performer_id) AS performing_doctor,
    l.service_code AS item_code,
    l.service_name AS item_name,
    if(l.payer_code = 3, 'BH', 'DV') AS line_payer,
    coalesce(sub.entry_code, grp.entry_code) AS subgroup_code,
    coalesce(sub.entry_name, grp.entry_name) AS subgroup_name,
    grp.entry_code AS group_code,
    l.revenue,
    l.other_funding::DOUBLE AS discount,
    l.total::DOUBLE AS total,
    l.insurer_pay::DOUBLE AS insurer_pay,
    l.co_pay::DOUBLE AS co_pay,
    l.self_pay::DOUBLE - l.share AS self_pay,
    p.paid_status,
    s.service_specialty AS specialty,
    l.discount_reason,
    r.referrer_code,
    t.performing_doctor_id AS treating_doctor_id,
    t.performing_doctor AS treating_doctor
FROM discounted_lines l
JOIN encounter_profile p USING (encounter_id)
JOIN encounter_specialty s USING (encounter_id)
LEFT JOIN first_treatment_per_chart t USING (chart_id)
LEFT JOIN referrers r USING (referrer_id)
LEFT JOIN receptions desk ON desk.encounter_id = l.encounter_id AND desk.received_at::DATE = l.performed_at::DATE
LEFT JOIN lookups grp ON grp.kind = 'service_group' AND grp.entry_id = l.group_id
LEFT JOIN lookups sub ON sub.kind = 'service_subgroup' AND sub.entry_id = l.subgroup_id
