SELECT
    admitted_at::DATE AS admission_day,
    exam_room_id,
    (SELECT entry_name FROM lookups WHERE kind = 'room' AND entry_id = exam_room_id) AS room,
    count(*) AS encounter_count,
    count(DISTINCT patient_id) AS patient_count,
    count(*) FILTER (payer_code = 1) AS insured_count
FROM encounters
WHERE admitted_at >= TIMESTAMP '2025-01-01' AND admitted_at < TIMESTAMP '2026-02-01'
GROUP BY admission_day, exam_room_id
