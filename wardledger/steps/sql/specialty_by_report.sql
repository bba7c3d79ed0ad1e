-- uses: encounter_specialty
SELECT
    encounter_id,
    service_specialty AS revenue_specialty,
    if(encounter_type = 2, 'Nội trú', if(digestive, 'Tiêu hóa', 'Đa Khoa')) AS payment_specialty
FROM encounters JOIN encounter_specialty USING (encounter_id) LEFT JOIN line_evidence USING (encounter_id)
