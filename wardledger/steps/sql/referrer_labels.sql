-- uses: referrers
SELECT
    encounter_id,
    coalesce(referrer_name, 'Tự đến') AS referrer_name,
    coalesce(referrer_group, 'TỰ ĐẾN') AS referrer_group
FROM encounters LEFT JOIN referrers USING (referrer_id)
