SELECT
    encounter_id,
    total - other_funding AS net,
    total::DOUBLE / nullif(quantity, 0)::DOUBLE AS unit_price,
    100 * other_funding::DOUBLE / nullif(total, 0)::DOUBLE AS waived_percent
FROM service_lines
