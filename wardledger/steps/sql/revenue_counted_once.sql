-- uses: invoice_discount_allocation, cashed_pharmacy_lines
SELECT encounter_id, service_day, item_code, revenue FROM invoice_discount_allocation
UNION ALL
SELECT encounter_id, service_day, item_code, amount::DOUBLE FROM cashed_pharmacy_lines
