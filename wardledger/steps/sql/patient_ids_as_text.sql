SELECT encounter_id, patient_id::VARCHAR AS patient_id FROM encounters
