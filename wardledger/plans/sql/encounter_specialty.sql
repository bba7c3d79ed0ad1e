-- uses: line_evidence
WITH passed AS (
    SELECT
        encounter_id,
        if(surgery, 'Phẫu thuật', NULL) AS surgery,
        if(surgical_unit AND admitted_at >= TIMESTAMP '2025-07-01', 'Ngoại phẫu', NULL) AS surgical_unit,
        if(encounter_type = 2, 'Nội trú', NULL) AS inpatient,
        if(digestive, 'Tiêu hóa', NULL) AS digestive
    FROM encounters FULL JOIN line_evidence USING (encounter_id)
)
SELECT
    encounter_id,
    coalesce(surgery, surgical_unit, inpatient, digestive, 'Đa Khoa') AS service_specialty,
    coalesce(inpatient, surgery, surgical_unit, digestive, 'Đa Khoa') AS pharmacy_specialty
FROM passed
