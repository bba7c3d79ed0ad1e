-- Visits per day and examination room. A template for reports of your own.
SELECT
    CAST(e.admitted_at AS DATE) AS admission_day,
    e.exam_room_id,
    rooms.entry_name AS room,
    count(*) AS encounter_count,
    count(DISTINCT e.patient_id) AS patient_count,
    count_if(e.payer_code = 1) AS insured_count
FROM encounters AS e
LEFT JOIN lookups AS rooms ON rooms.kind = 'room' AND rooms.entry_id = e.exam_room_id
WHERE CAST(e.admitted_at AS DATE) BETWEEN :period_start AND :period_end
GROUP BY ALL
