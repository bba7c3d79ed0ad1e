-- uses: real_encounters, recorded_days
WITH stays AS (
    SELECT admitted_at::DATE AS came, discharged_at::DATE AS went
    FROM real_encounters
    WHERE encounter_type = 2 AND admitted_at <= coalesce(discharged_at, admitted_at)
)
SELECT
    day AS census_day,
    count(came) FILTER (came = day) AS admitted_count,
    count(came) FILTER (went = day) AS discharged_count,
    count(came) FILTER (went IS NULL OR went > day) AS occupied_count,
    count(came) FILTER (went IS NULL) AS unclosed_count
FROM recorded_days LEFT JOIN stays ON came <= day
GROUP BY day
