-- uses: revenue_detail
WITH monthly AS (
    SELECT
        sales_owner,
        date_trunc('month', admission_day)::DATE AS month_start,
        count(DISTINCT encounter_id) AS encounter_count,
        coalesce(sum(revenue), 0) AS revenue,
        coalesce(sum(revenue) FILTER (paid_status = 'Đã nộp'), 0) AS paid_revenue
    FROM revenue_detail GROUP BY ALL
)
SELECT m.*, p.revenue AS previous_revenue, if(p.revenue >= 1, m.revenue / p.revenue, NULL) AS revenue_ratio
FROM monthly m
LEFT JOIN monthly p
    ON p.sales_owner IS NOT DISTINCT FROM m.sales_owner AND p.month_start + INTERVAL 1 MONTH = m.month_start
