-- uses: real_encounters
SELECT
    date_trunc('month', performed_at)::DATE AS month_start,
    CASE
        WHEN coalesce(quantity, 0) = 0 THEN 'voided'
        WHEN e.encounter_id IS NULL THEN 'no_encounter'
        WHEN patient_name IS NULL THEN 'no_patient_name'
        WHEN contains(patient_name, 'TEST') THEN 'test_patient'
        WHEN status = 0 OR discharge_type = 7 THEN 'excluded_chart'
        WHEN admitted_at IS NULL THEN 'no_admission_day'
        WHEN year(admitted_at) <> 2025 THEN 'outside_period'
        ELSE 'reported'
    END AS fate,
    count(*) AS line_count,
    coalesce(sum(total - other_funding), 0)::DECIMAL(28, 2) AS net
FROM service_lines l
LEFT JOIN real_encounters e ON e.encounter_id = l.encounter_id
LEFT JOIN charts USING (chart_id)
GROUP BY ALL
