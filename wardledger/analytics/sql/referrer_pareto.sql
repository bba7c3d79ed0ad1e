-- uses: charged_lines, referrers
WITH brought AS (
    SELECT referrer_id, referrer_name, sum(net)::DECIMAL(28, 2) AS net
    FROM charged_lines JOIN referrers USING (referrer_id)
    GROUP BY ALL HAVING sum(net) > 0
)
SELECT
    *,
    row_number() OVER best_first::INTEGER AS net_rank,
    sum(net) OVER best_first::DOUBLE / sum(net) OVER ()::DOUBLE AS cumulative_share,
    CASE
        WHEN sum(net) OVER best_first - net < 0.80 * sum(net) OVER () THEN 'A'
        WHEN sum(net) OVER best_first - net < 0.95 * sum(net) OVER () THEN 'B'
        ELSE 'C'
    END AS tier
FROM brought
WINDOW best_first AS (ORDER BY net DESC, referrer_id)
