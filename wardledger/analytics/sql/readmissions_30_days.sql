-- uses: visits
WITH stays AS (FROM visits WHERE encounter_type = 2)
SELECT
    stay.encounter_id,
    stay.patient_id,
    stay.discharged_at::DATE AS discharge_day,
    later.encounter_id AS readmission_id,
    (later.admission_day - discharge_day)::INTEGER AS days_between,
    if(readmission_id IS NULL, NULL, coalesce(nullif(stay.main_icd10, '') = later.main_icd10, false)) AS same_diagnosis
FROM stays stay
LEFT JOIN stays later
    ON later.patient_id = stay.patient_id AND later.admitted_at > stay.discharged_at
    AND later.admission_day <= stay.discharged_at::DATE + 30
WHERE stay.discharged_at >= stay.admitted_at
QUALIFY 1 = row_number() OVER (PARTITION BY stay.encounter_id ORDER BY later.admitted_at, later.encounter_id)
