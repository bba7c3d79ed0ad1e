-- uses: revenue_detail, payment_approval, calls_by_period
WITH handed_over AS (
    SELECT 'revenue_detail' AS report, 40 AS column_count, encounter_id, service_day::VARCHAR AS day,
        if(month(admission_day) = 10, DATE '2025-11-30', DATE '2025-12-20') AS run_day
    FROM revenue_detail WHERE month(admission_day) IN (10, 11)
    UNION ALL
    SELECT 'payment_approval', 17, encounter_id, service_day::VARCHAR, DATE '2025-12-20'
    FROM payment_approval WHERE approval_day IS NULL OR approval_day BETWEEN '2025-12-01' AND '2025-12-20'
    UNION ALL
    SELECT 'patient_followup', 26, encounter_id, visit_day, DATE '2025-12-20'
    FROM calls_by_period WHERE period = 'december to date'
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY report, run_day
        ORDER BY if(report = 'patient_followup', day, '') NULLS LAST, encounter_id NULLS LAST, day NULLS LAST
    ) AS position
    FROM handed_over
)
SELECT
    report,
    row_number() OVER (PARTITION BY report ORDER BY run_day, min(position)) AS chunk_no,
    run_day,
    count(*) AS row_count,
    column_count,
    first(encounter_id ORDER BY position) AS first_encounter_id,
    first(day ORDER BY position) AS first_day,
    last(encounter_id ORDER BY position) AS last_encounter_id,
    last(day ORDER BY position) AS last_day
FROM numbered
GROUP BY report, run_day, column_count, (position - 1) // 1000
