SELECT
    encounter_id, patient_code, patient_name, birth_year, phone,
    strftime(admitted_at, '%Y-%m-%d') AS admitted_at,
    strftime(discharged_at, '%Y-%m-%d') AS discharged_at,
    strftime(approved_at, '%Y-%m-%d') AS approved_at,
    strftime(cost_updated_at, '%Y-%m-%d') AS cost_updated_at,
    advice, lab_summary
FROM encounters LEFT JOIN charts ON chart_id = exam_chart_id
