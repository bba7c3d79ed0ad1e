SELECT encounter_id, max(assistant_id) AS assistant_id FROM treatments GROUP BY encounter_id
