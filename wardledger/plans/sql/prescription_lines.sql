SELECT
    encounter_id,
    format('{}: {} viên {} ({})', medicine_name, rtrim(rtrim(drug_quantity::VARCHAR, '0'), '.'), drug_usage, drug_route)
        AS prescription
FROM service_lines
JOIN (SELECT DISTINCT medicine_id, medicine_name FROM pharmacy_lines) ON medicine_id = service_id
WHERE encounter_id IS NOT NULL AND drug_master_id IS NOT NULL AND drug_quantity > 0 AND prescription IS NOT NULL
