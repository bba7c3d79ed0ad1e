-- uses: real_encounters
WITH lags AS (
    SELECT *, (epoch_us(approved_at) - epoch_us(discharged_at)) // 1000000 AS lag
    FROM real_encounters WHERE approved_at >= discharged_at
)
SELECT
    date_trunc('month', discharged_at)::DATE AS month_start,
    if(payer_code = 1, 'BH', 'DV') AS patient_payer,
    count(*) AS encounter_count,
    avg(lag) AS mean_seconds,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS p50_seconds,
    list(lag ORDER BY lag)[(9 * count(*) + 9) // 10] AS p90_seconds,
    max(lag) AS max_seconds
FROM lags
GROUP BY month_start, patient_payer
