-- uses: cashed_bills
SELECT
    b.*,
    b.encounter_id IS NOT DISTINCT FROM 0 AS retail,
    if(b.encounter_id <> 0, e.admitted_at, b.billed_at)::DATE AS admission_day,
    b.billed_at::DATE AS service_day,
    if(b.encounter_id = 0 OR e.encounter_type = 1, 'Ngoại trú', 'Nội trú') AS care_type,
    l.medicine_id,
    l.medicine_code AS item_code,
    l.medicine_name AS item_name,
    l.quantity,
    (l.price::DECIMAL(19, 2) * l.quantity)::DECIMAL(38, 4) AS amount
FROM pharmacy_lines l
JOIN cashed_bills b USING (bill_id)
LEFT JOIN encounters e USING (encounter_id)
