-- uses: first_treatments
SELECT
    t.treatment_id, f.ordering_department_id, f.ordering_room_id, f.assistant_id AS ordering_doctor_id,
    f.performing_department_id, f.performing_room_id, f.performer_id AS performing_doctor_id
FROM treatments t LEFT JOIN first_treatments f USING (chart_id)
