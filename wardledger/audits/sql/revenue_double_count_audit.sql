-- uses: discounted_lines, referrers
WITH counted AS (
    SELECT
        date_trunc('month', admitted_at)::DATE AS month_start,
        coalesce(revenue, 0) AS revenue,
        greatest(1, (
            SELECT count(*) FROM receptions desk
            WHERE desk.encounter_id = l.encounter_id AND received_at::DATE = performed_at::DATE
        )) AS checkins,
        greatest(1, (
            SELECT count(*) FROM sales_assignments a
            WHERE a.referrer_code = r.referrer_code AND a.referrer_group = coalesce(r.referrer_group, 'TỰ ĐẾN')
                AND admitted_at::DATE BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
        )) AS owners
    FROM discounted_lines l
    JOIN encounters USING (encounter_id)
    LEFT JOIN referrers r ON r.referrer_id = l.referrer_id
    WHERE year(admitted_at) = 2025
)
SELECT
    month_start,
    count(*) AS line_count,
    sum(checkins * owners)::BIGINT AS reported_rows,
    count(*) FILTER (checkins > 1) AS multi_reception_lines,
    count(*) FILTER (owners > 1) AS multi_owner_lines,
    sum(revenue) AS revenue_once,
    sum(revenue * checkins * owners) AS reported_revenue
FROM counted
GROUP BY month_start
