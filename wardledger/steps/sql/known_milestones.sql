-- uses: real_encounters
SELECT
    encounter_id, nullif(referrer_id, 0) AS referrer_id,
    discharged_at::DATE AS discharge_day, approved_at::DATE AS approval_day
FROM real_encounters
