-- uses: priced_visits
WITH patients AS (
    SELECT
        patient_id,
        last(patient_name ORDER BY admitted_at, encounter_id) AS patient_name,
        last(phone ORDER BY admitted_at, encounter_id) AS phone,
        max(admission_day) AS last_visit_day,
        count(*) AS visit_count,
        sum(net)::DECIMAL(28, 2) AS net
    FROM priced_visits GROUP BY patient_id
)
FROM patients
WHERE visit_count >= 2 AND DATE '2026-01-31' - last_visit_day > 90 AND trim(phone, ' ') <> ''
    AND patient_id NOT IN (
        SELECT patient_id FROM visits JOIN appointments USING (encounter_id) WHERE due_at >= TIMESTAMP '2026-01-31'
    )
