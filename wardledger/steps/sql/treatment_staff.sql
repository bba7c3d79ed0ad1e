SELECT
    treatment_id,
    (SELECT entry_name FROM lookups WHERE kind = 'staff' AND entry_id = performer_id) AS performer,
    (SELECT entry_name FROM lookups WHERE kind = 'staff' AND entry_id = assistant_id) AS assistant,
    (SELECT entry_name FROM lookups WHERE kind = 'room' AND entry_id = room_id) AS room
FROM treatments
