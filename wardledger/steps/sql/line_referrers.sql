-- uses: referrers
SELECT referrer_id, encounter_id, referrer_code, referrer_name, referrer_group
FROM service_lines LEFT JOIN referrers USING (referrer_id)
