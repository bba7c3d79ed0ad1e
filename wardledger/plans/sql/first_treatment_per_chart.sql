-- uses: first_treatments
SELECT
    chart_id,
    treatment_id,
    (SELECT entry_name FROM lookups WHERE kind = 'department' AND entry_id = ordering_department_id)
        AS ordering_department,
    (SELECT entry_name FROM lookups WHERE kind = 'room' AND entry_id = ordering_room_id) AS ordering_room,
    (SELECT entry_name FROM lookups WHERE kind = 'department' AND entry_id = performing_department_id)
        AS performing_department,
    (SELECT entry_name FROM lookups WHERE kind = 'room' AND entry_id = performing_room_id) AS performing_room,
    assistant_id AS ordering_doctor_id,
    (SELECT entry_name FROM lookups WHERE kind = 'staff' AND entry_id = assistant_id) AS ordering_doctor,
    performer_id AS performing_doctor_id,
    (SELECT entry_name FROM lookups WHERE kind = 'staff' AND entry_id = performer_id) AS performing_doctor
FROM first_treatments
