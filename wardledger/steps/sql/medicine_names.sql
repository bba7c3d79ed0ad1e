SELECT medicine_id, string_agg(DISTINCT l.medicine_name, '; ' ORDER BY l.medicine_name) AS medicine_name
FROM pharmacy_lines l WHERE l.medicine_name IS NOT NULL
GROUP BY medicine_id
