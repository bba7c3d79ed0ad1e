WITH numbered AS (
    SELECT
        encounter_id, service_id, quantity, total, performed_at,
        row_number() OVER (PARTITION BY encounter_id, service_id, quantity, total ORDER BY performed_at)::INTEGER
            AS number
    FROM service_lines
    WHERE performed_at::DATE NOT IN ('0001-01-01', '2001-01-01')
        AND encounter_id IS NOT NULL AND service_id IS NOT NULL AND total IS NOT NULL
)
SELECT
    r.encounter_id, r.service_id, r.quantity, r.total,
    r.number AS reversal_no, r.performed_at AS reversed_at, c.performed_at AS charged_at
FROM numbered r
LEFT JOIN numbered c
    ON c.encounter_id = r.encounter_id AND c.service_id = r.service_id AND c.number = r.number
    AND c.quantity = -r.quantity AND c.total = -r.total
WHERE r.quantity < 0
