-- uses: visits
WITH seen AS (
    SELECT
        patient_id,
        date_trunc('month', min(admission_day) OVER (PARTITION BY patient_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, date_trunc('month', admission_day)) AS months_since
    FROM visits WHERE admission_day <= DATE '2026-01-31'
),
grid AS (
    SELECT
        cohort_month,
        unnest(generate_series(0, date_diff('month', cohort_month, DATE '2026-01-01')))::INTEGER AS months_since,
        cohort_size
    FROM (SELECT cohort_month, count(DISTINCT patient_id) AS cohort_size FROM seen GROUP BY cohort_month)
)
SELECT grid.*, count(DISTINCT patient_id) AS active_patients, active_patients / cohort_size AS retention
FROM grid LEFT JOIN seen USING (cohort_month, months_since)
GROUP BY grid.cohort_month, grid.months_since, cohort_size
