SELECT
    encounter_id,
    format(
        '{}: {} viên {} ({})', ifnull(service_name, ''), rtrim(rtrim(drug_quantity::VARCHAR, '0'), '.'),
        ifnull(drug_usage, ''), ifnull(drug_route, '')
    ) AS dosage
FROM service_lines
WHERE encounter_id IS NOT NULL AND service_id IS NOT NULL AND drug_master_id IS NOT NULL AND drug_quantity > 0
