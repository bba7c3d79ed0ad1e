SELECT
    *,
    if(exam_request <> '', performing_room_id, room_id) AS ordering_room_id,
    if(exam_request <> '', performing_department_id, department_id) AS ordering_department_id
FROM treatments
WHERE chart_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY chart_id ORDER BY treated_at NULLS LAST, length(exam_request) DESC NULLS FIRST, treatment_id
)
