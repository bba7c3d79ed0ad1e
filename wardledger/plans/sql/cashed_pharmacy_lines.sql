-- uses: pharmacy_sales
SELECT
    bill_id, retail, nullif(encounter_id, 0) AS encounter_id, admission_day, service_day, care_type,
    item_code, item_name, amount
FROM pharmacy_sales
