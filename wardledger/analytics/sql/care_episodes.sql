-- uses: priced_visits
WITH RECURSIVE starts AS (
    SELECT patient_id, 1 AS episode_no, min(admission_day) AS start_day FROM visits GROUP BY patient_id
    UNION ALL
    SELECT patient_id, episode_no + 1, min(admission_day)
    FROM starts JOIN visits USING (patient_id)
    WHERE admission_day > start_day + 30
    GROUP BY patient_id, episode_no
)
SELECT starts.*, max(admission_day) AS last_day, count(*) AS visit_count, sum(net)::DECIMAL(28, 2) AS net
FROM starts JOIN priced_visits USING (patient_id)
WHERE admission_day BETWEEN start_day AND start_day + 30
GROUP BY ALL
