-- uses: delivered_lines
WITH members AS (
    SELECT DISTINCT encounter_id, performed_at::DATE AS day, service_id
    FROM delivered_lines WHERE encounter_id IS NOT NULL AND service_id IS NOT NULL
),
reach AS (SELECT service_id, count(*) AS baskets FROM members GROUP BY service_id),
pairs AS (
    SELECT a.service_id, b.service_id AS companion_id, count(*) AS pair_baskets
    FROM members a JOIN members b USING (encounter_id, day)
    WHERE a.service_id <> b.service_id
    GROUP BY ALL
)
SELECT
    p.*,
    own.baskets AS service_baskets,
    pair_baskets / own.baskets AS confidence,
    confidence / (other.baskets / (SELECT count(DISTINCT (encounter_id, day)) FROM members)) AS lift
FROM pairs p
JOIN reach own USING (service_id)
JOIN reach other ON other.service_id = companion_id
WHERE pair_baskets >= 3 AND 5 * pair_baskets >= own.baskets
