SELECT encounter_id, 'https://results.example/' || sha256(patient_id::VARCHAR) AS result_link FROM encounters
