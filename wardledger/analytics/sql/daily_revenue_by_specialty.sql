-- uses: revenue_detail
WITH grid AS (
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS admission_day,
        specialty
    FROM (SELECT DISTINCT specialty FROM revenue_detail)
),
daily AS (
    SELECT
        admission_day, specialty, count(item_class) AS line_count, count(DISTINCT encounter_id) AS encounter_count,
        coalesce(sum(revenue), 0) AS revenue
    FROM grid LEFT JOIN revenue_detail USING (admission_day, specialty)
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY specialty, month(admission_day) ORDER BY admission_day)
    AS month_to_date_revenue
FROM daily
