SELECT r.entry_id AS referrer_id, r.entry_code AS referrer_code, r.entry_name AS referrer_name,
    g.entry_name AS referrer_group
FROM lookups r
LEFT JOIN lookups g ON g.kind = 'referrer_group' AND g.entry_id = r.parent_id
WHERE r.kind = 'referrer'
