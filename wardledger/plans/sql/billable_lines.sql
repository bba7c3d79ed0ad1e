SELECT l.*
FROM service_lines l
WHERE quantity <> 0
    AND EXISTS (FROM encounters e WHERE e.encounter_id = l.encounter_id AND NOT contains(patient_name, 'TEST'))
    AND NOT EXISTS (FROM charts c WHERE c.chart_id = l.chart_id AND (status = 0 OR discharge_type = 7))
