-- uses: real_encounters, referrers
WITH referred AS (
    SELECT encounter_id, admitted_at::DATE AS admission_day, referrer_code,
        coalesce(referrer_group, 'TỰ ĐẾN') AS referrer_group
    FROM real_encounters JOIN referrers USING (referrer_id)
    WHERE admitted_at IS NOT NULL AND referrer_code IS NOT NULL
)
SELECT
    r.*,
    if(count(sales_owner) = 0, 'unowned', 'contested') AS finding,
    count(DISTINCT sales_owner) AS owner_count,
    string_agg(DISTINCT sales_owner, '; ' ORDER BY sales_owner) AS owners
FROM referred r
LEFT JOIN sales_assignments a
    ON a.referrer_code = r.referrer_code AND a.referrer_group = r.referrer_group
    AND admission_day BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
GROUP BY r.encounter_id, r.admission_day, r.referrer_code, r.referrer_group
HAVING owner_count <> 1
