-- uses: delivered_lines
WITH instants AS (
    SELECT
        encounter_id, service_id, performed_at, count(*) AS lines, sum(coalesce(total, 0)) AS amount,
        performed_at > lag(performed_at) OVER in_order + INTERVAL 10 MINUTE AS opens
    FROM delivered_lines
    WHERE encounter_id IS NOT NULL AND service_id IS NOT NULL
    GROUP BY encounter_id, service_id, performed_at
    WINDOW in_order AS (PARTITION BY encounter_id, service_id ORDER BY performed_at)
),
runs AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY encounter_id, service_id ORDER BY performed_at) AS run
    FROM instants
)
SELECT
    encounter_id, service_id, min(performed_at) AS first_at, max(performed_at) AS last_at,
    sum(lines)::BIGINT AS line_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM runs
GROUP BY encounter_id, service_id, run
HAVING line_count >= 2
