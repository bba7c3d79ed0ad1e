SELECT
    bill_id,
    CASE
        WHEN encounter_id = 0 THEN 'THUOCLE'
        WHEN EXISTS (FROM receptions r WHERE r.encounter_id = b.encounter_id AND received_at::DATE = cashed_at::DATE)
            THEN 'KCB'
        ELSE 'DTB'
    END AS visit_kind
FROM pharmacy_bills b
