-- uses: service_entries
SELECT * EXCLUDE (treating_doctor_id, treating_doctor) FROM service_entries
