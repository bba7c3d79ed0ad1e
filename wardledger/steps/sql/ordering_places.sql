SELECT
    treatment_id,
    if(exam_request <> '', performing_room_id, room_id) AS ordering_room_id,
    if(exam_request <> '', performing_department_id, department_id) AS ordering_department_id
FROM treatments
