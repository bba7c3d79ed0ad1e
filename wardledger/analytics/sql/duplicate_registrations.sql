-- Names are compared as lists of code points, since `levenshtein` counts bytes here.
WITH patients AS (
    SELECT
        patient_id, birth_year, gender_code, ward_id,
        regexp_replace(trim(lower(nfc_normalize(patient_name)), ' '), ' +', ' ', 'g') AS name,
        regexp_replace(phone, '[^0-9]', '', 'g') AS number
    FROM encounters
    WHERE patient_id IS NOT NULL
    QUALIFY encounter_id = max(encounter_id) OVER (PARTITION BY patient_id)
),
spelled AS (
    SELECT *, [substr(name, 1, i - 1) || substr(name, i + 1) FOR i IN generate_series(1, length(name))] AS shortened
    FROM patients WHERE name <> ''
)
SELECT
    a.patient_id,
    b.patient_id AS other_patient_id,
    (a.name <> b.name)::INTEGER AS name_distance,
    coalesce(nullif(a.number, '') = b.number, false) AS same_phone
FROM spelled a JOIN spelled b USING (birth_year, gender_code, ward_id)
WHERE a.patient_id < b.patient_id
    AND (
        list_contains(a.shortened, b.name) OR list_contains(b.shortened, a.name)
        OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)])
    )
