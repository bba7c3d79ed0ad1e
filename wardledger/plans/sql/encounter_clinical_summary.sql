WITH first_bookings AS (
    FROM appointments
    QUALIFY 1 = row_number() OVER (
        PARTITION BY chart_id ORDER BY created_at NULLS LAST, due_at NULLS LAST, booker_id NULLS LAST
    )
),
assistants AS (SELECT encounter_id, max(assistant_id) AS assistant_id FROM treatments GROUP BY encounter_id)
SELECT
    e.encounter_id,
    (SELECT entry_name FROM lookups WHERE kind = 'staff' AND entry_id = assistant_id) AS treatment_assistant,
    (SELECT min(visit_reason) FROM exams WHERE exams.chart_id = e.exam_chart_id) AS visit_reason,
    strftime(b.due_at, '%Y-%m-%d') AS first_appointment_day,
    b.booker_id AS first_booker_id,
    (SELECT entry_name FROM lookups WHERE kind = 'staff' AND entry_id = b.booker_id) AS booker_name
FROM encounters e
LEFT JOIN assistants USING (encounter_id)
LEFT JOIN first_bookings b ON b.chart_id = e.exam_chart_id
