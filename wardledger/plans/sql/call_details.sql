-- uses: followup_contacts, encounter_clinical_summary, encounter_prescriptions
SELECT
    c.*,
    s.* EXCLUDE (encounter_id),
    p.prescription,
    e.admitted_at, e.discharged_at, e.exam_chart_id, e.exam_room_id,
    (SELECT entry_name FROM lookups WHERE kind = 'ward' AND entry_id = e.ward_id) AS ward,
    (SELECT entry_name FROM lookups WHERE kind = 'district' AND entry_id = e.district_id) AS district,
    (SELECT entry_name FROM lookups WHERE kind = 'province' AND entry_id = e.province_id) AS province
FROM followup_contacts c
JOIN encounters e USING (encounter_id)
JOIN encounter_clinical_summary s USING (encounter_id)
JOIN encounter_prescriptions p USING (encounter_id)
