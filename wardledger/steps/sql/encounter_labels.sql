-- uses: encounter_profile
SELECT
    encounter_id, care_type, patient_payer, gender AS ledger_gender,
    if(gender_code IN (1, 2), gender, '') AS recorded_gender
FROM encounter_profile JOIN encounters USING (encounter_id)
