SELECT encounter_id, (SELECT entry_name FROM lookups WHERE kind = 'staff' AND entry_id = assistant_id) AS exam_doctor
FROM encounters LEFT JOIN charts ON chart_id = exam_chart_id
