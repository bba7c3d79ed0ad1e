-- uses: highest_assistants
SELECT
    encounter_id, assistant_id,
    (SELECT entry_name FROM lookups WHERE kind = 'staff' AND entry_id = assistant_id) AS assistant
FROM encounters LEFT JOIN highest_assistants USING (encounter_id)
