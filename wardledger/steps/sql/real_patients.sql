SELECT encounter_id, patient_name FROM encounters WHERE strpos(patient_name, 'TEST') = 0
