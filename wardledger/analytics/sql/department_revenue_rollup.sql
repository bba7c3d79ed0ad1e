-- uses: revenue_detail
SELECT
    CASE grouping(performing_department, performing_room) WHEN 0 THEN 'room' WHEN 1 THEN 'department' ELSE 'all' END
        AS level,
    performing_department,
    performing_room,
    count(*) AS line_count,
    count(DISTINCT encounter_id) AS encounter_count,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(discount), 0) AS discount,
    coalesce(sum(insurer_pay), 0) AS insurer_pay
FROM revenue_detail
GROUP BY ROLLUP (performing_department, performing_room)
