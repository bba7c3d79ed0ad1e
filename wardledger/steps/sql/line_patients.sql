SELECT encounter_id, service_id, patient_id, admitted_at FROM service_lines LEFT JOIN encounters USING (encounter_id)
