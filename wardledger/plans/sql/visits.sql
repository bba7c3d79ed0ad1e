-- uses: real_encounters
SELECT *, admitted_at::DATE AS admission_day FROM real_encounters WHERE patient_id IS NOT NULL
    AND admitted_at IS NOT NULL
