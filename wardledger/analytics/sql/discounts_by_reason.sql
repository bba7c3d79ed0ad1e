SELECT
    nullif(lower(trim(discount_reason, ' ')), '') AS reason,
    count(*) AS line_count,
    count(DISTINCT encounter_id) AS encounter_count,
    count(DISTINCT discount_reason) AS spelling_count,
    sum(other_funding)::DECIMAL(28, 2) AS discount,
    sum(coalesce(total, 0))::DECIMAL(28, 2) AS total_amount,
    discount::DOUBLE / nullif(total_amount, 0)::DOUBLE AS discount_rate
FROM service_lines
WHERE quantity <> 0 AND other_funding <> 0
GROUP BY reason
