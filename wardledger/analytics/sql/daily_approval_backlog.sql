-- uses: real_encounters, charged_lines, recorded_days
WITH claims AS (SELECT encounter_id, sum(insurer_pay) AS claim FROM charged_lines GROUP BY encounter_id)
SELECT
    day AS backlog_day,
    count(encounter_id) AS waiting_count,
    coalesce(sum(claim), 0)::DECIMAL(28, 2) AS waiting_claims,
    count(*) FILTER (day - discharged_at::DATE > 30) AS overdue_count
FROM recorded_days
LEFT JOIN real_encounters ON discharged_at::DATE <= day AND day < coalesce(approved_at::DATE, DATE 'infinity')
LEFT JOIN claims USING (encounter_id)
GROUP BY day
