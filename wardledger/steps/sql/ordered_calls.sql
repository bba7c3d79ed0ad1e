-- uses: patient_followup
FROM patient_followup ORDER BY visit_day NULLS LAST, encounter_id
