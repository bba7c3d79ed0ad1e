-- uses: payment_approval
WITH pending AS (
    SELECT *, coalesce(discharge_day, admission_day) AS since, DATE '2026-01-31' - since AS age
    FROM payment_approval WHERE approval_day IS NULL
)
SELECT
    CASE
        WHEN since IS NULL OR since IN ('0001-01-01', '2001-01-01') THEN 'undated'
        WHEN age > 180 THEN '181+' WHEN age > 90 THEN '91-180' WHEN age > 30 THEN '31-90' ELSE '0-30'
    END AS age_band,
    care_type,
    count(DISTINCT encounter_id) AS encounter_count,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(insurer_pay), 0) AS insurer_pay
FROM pending
GROUP BY ALL
