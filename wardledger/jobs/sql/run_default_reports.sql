-- uses: revenue_detail, payment_approval, calls_by_period
WITH totals AS (
    SELECT 1 AS position, 'revenue_detail' AS report, count(*) AS row_count, 40 AS column_count,
        count(DISTINCT encounter_id) AS encounter_count, sum(revenue) AS revenue
    FROM revenue_detail WHERE admission_day BETWEEN '2025-12-01' AND '2025-12-20'
    UNION ALL
    SELECT 2, 'payment_approval', count(*), 17, count(DISTINCT encounter_id), sum(revenue)::DOUBLE
    FROM payment_approval WHERE approval_day IS NULL OR approval_day BETWEEN '2025-12-01' AND '2025-12-20'
    UNION ALL
    SELECT 3, 'patient_followup', count(*), 26, count(DISTINCT encounter_id), NULL
    FROM calls_by_period WHERE period = 'december to date'
)
SELECT
    position, report, DATE '2025-12-01' AS period_start, DATE '2025-12-20' AS period_end, 'ok' AS status,
    row_count, column_count, encounter_count, revenue
FROM totals
