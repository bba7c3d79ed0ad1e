-- uses: real_encounters
SELECT encounter_id, approved_at::DATE AS approval_day
FROM real_encounters WHERE approved_at IS NULL OR year(approved_at) = 2025
