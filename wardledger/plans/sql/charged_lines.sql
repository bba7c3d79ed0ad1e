SELECT
    *,
    coalesce(total - other_funding, 0) AS net,
    coalesce(performed_at::DATE NOT IN ('0001-01-01', '2001-01-01'), false) AS dated
FROM service_lines
WHERE quantity <> 0
