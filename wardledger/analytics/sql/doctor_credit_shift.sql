-- uses: discounted_lines, first_treatments
WITH credited AS (
    SELECT l.performer_id AS by_line, t.performer_id AS by_chart, revenue, by_line IS DISTINCT FROM by_chart AS moved
    FROM discounted_lines l LEFT JOIN first_treatments t USING (chart_id)
),
giving AS (SELECT by_line, sum(revenue) AS revenue, count(*) FILTER (moved) AS moved FROM credited GROUP BY by_line),
taking AS (SELECT by_chart, sum(revenue) AS revenue, count(*) FILTER (moved) AS moved FROM credited GROUP BY by_chart)
SELECT
    coalesce(by_line, by_chart) AS doctor_id,
    coalesce(giving.revenue, 0) AS line_revenue,
    coalesce(taking.revenue, 0) AS treating_revenue,
    coalesce(giving.moved, 0) AS lines_lost,
    coalesce(taking.moved, 0) AS lines_gained
FROM giving FULL JOIN taking ON by_line IS NOT DISTINCT FROM by_chart
