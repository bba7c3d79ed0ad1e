-- uses: prescription_lines
SELECT encounter_id, string_agg(DISTINCT prescription, '; ' ORDER BY prescription) AS prescription
FROM encounters LEFT JOIN prescription_lines USING (encounter_id)
GROUP BY encounter_id
