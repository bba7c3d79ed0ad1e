-- uses: pharmacy_sales
WITH prescriptions AS (
    SELECT DISTINCT
        encounter_id,
        service_id,
        EXISTS (
            FROM pharmacy_sales s
            WHERE s.encounter_id = l.encounter_id AND s.medicine_id = l.service_id AND s.quantity > 0 AND NOT retail
        ) AS filled
    FROM service_lines l
    WHERE encounter_id IS NOT NULL AND service_id IS NOT NULL AND drug_master_id IS NOT NULL AND drug_quantity > 0
)
SELECT
    service_id AS medicine_id, count(*) AS prescribed_count, count(*) FILTER (filled) AS filled_count,
    filled_count / prescribed_count AS fill_rate
FROM prescriptions
GROUP BY service_id
