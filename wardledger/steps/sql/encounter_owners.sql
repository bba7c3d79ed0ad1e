-- uses: referrers
SELECT encounter_id, sales_owner
FROM encounters
LEFT JOIN referrers r USING (referrer_id)
LEFT JOIN sales_assignments a
    ON a.referrer_code = r.referrer_code AND a.referrer_group = coalesce(r.referrer_group, 'TỰ ĐẾN')
    AND admitted_at::DATE BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
