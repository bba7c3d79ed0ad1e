-- uses: delivered_lines
WITH waits AS (
    SELECT performing_department_id, received_at, (epoch_us(performed_at) - epoch_us(received_at)) // 1000000 AS wait
    FROM delivered_lines l ASOF JOIN receptions r ON l.encounter_id = r.encounter_id AND performed_at >= received_at
    WHERE performed_at::DATE = received_at::DATE
)
SELECT
    performing_department_id, hour(received_at)::INTEGER AS checkin_hour,
    count(*) AS line_count, avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM waits
GROUP BY ALL
