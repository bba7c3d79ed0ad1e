-- uses: visits
WITH compared AS (
    SELECT *, (phone, ward_id, payer_code) IS DISTINCT FROM lag((phone, ward_id, payer_code)) OVER in_order AS opens
    FROM visits
    WINDOW in_order AS (PARTITION BY patient_id ORDER BY admitted_at, encounter_id)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY patient_id ORDER BY admitted_at, encounter_id)::INTEGER
        AS version_no
    FROM compared
)
SELECT
    patient_id, version_no, phone, ward_id, payer_code,
    min(admitted_at) AS valid_from,
    lead(min(admitted_at)) OVER (PARTITION BY patient_id ORDER BY version_no) AS valid_to,
    count(*) AS encounter_count
FROM numbered
GROUP BY patient_id, version_no, phone, ward_id, payer_code
