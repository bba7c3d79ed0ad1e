-- uses: revenue_detail
WITH credits AS (
    SELECT admission_day, 'ordering' AS doctor_role, ordering_doctor_id AS doctor_id, ordering_doctor AS doctor, revenue
    FROM revenue_detail
    UNION ALL
    SELECT admission_day, 'performing', performing_doctor_id, performing_doctor, revenue FROM revenue_detail
),
monthly AS (
    SELECT
        date_trunc('month', admission_day)::DATE AS month_start, doctor_role, doctor_id, doctor,
        count(*) AS line_count, coalesce(sum(revenue), 0) AS revenue
    FROM credits WHERE doctor_id <> 0 GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (PARTITION BY month_start, doctor_role ORDER BY round(revenue, 2) DESC, doctor_id)::INTEGER
        AS revenue_rank
FROM monthly
