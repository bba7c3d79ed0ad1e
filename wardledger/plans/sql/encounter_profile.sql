SELECT
    encounter_id,
    admitted_at::DATE AS admission_day,
    CASE
        WHEN paid_flag <> 1 THEN NULL
        WHEN paid_flag = 1 AND approved_at::DATE = DATE '0001-01-01'
            THEN if(discharged_at::DATE = DATE '0001-01-01', cost_updated_at, discharged_at)
        ELSE approved_at
    END::DATE AS discharge_day,
    if(encounter_type = 1, 'Ngoại trú', 'Nội trú') AS care_type,
    if(payer_code = 1, 'BH', 'DV') AS patient_payer,
    patient_code,
    patient_name,
    birth_year,
    if(gender_code = 2, 'Nữ', 'Nam') AS gender,
    phone,
    concat_ws(', ', ward_name, district_name, province_name) AS address,
    if(paid_flag = 1, 'Đã nộp', 'Chưa nộp') AS paid_status
FROM encounters
