-- uses: real_encounters
SELECT
    encounter_id,
    date_trunc('month', approved_at)::DATE AS month_start,
    if(payer_code = 1, 'BH', 'DV') AS patient_payer,
    row_number() OVER (PARTITION BY month_start, patient_payer ORDER BY sha256('audit:' || encounter_id))::INTEGER
        AS draw_no,
    count(*) OVER (PARTITION BY month_start, patient_payer) AS stratum_size,
    stratum_size / least(stratum_size, 25) AS weight
FROM real_encounters
WHERE approved_at IS NOT NULL
QUALIFY draw_no <= 25
