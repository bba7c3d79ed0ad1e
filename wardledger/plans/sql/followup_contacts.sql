-- uses: referrers
SELECT
    encounter_id,
    strftime(admitted_at, '%Y-%m-%d') AS visit_day,
    patient_code,
    patient_name,
    CASE gender_code WHEN 1 THEN 'Nam' WHEN 2 THEN 'Nữ' ELSE '' END AS gender,
    birth_year,
    phone,
    referrer_name,
    referrer_group,
    main_icd10 || '-' || e.main_diagnosis AS main_diagnosis,
    other_icd10 || '-' || e.other_diagnosis AS other_diagnosis,
    'https://results.example/' || sha256(patient_id::VARCHAR) AS result_link
FROM encounters e JOIN referrers USING (referrer_id)
WHERE trim(phone, ' ') <> ''
    AND NOT contains(lower(referrer_group), 'khám sức khỏe')
    AND lower(main_icd10 || '-' || e.main_diagnosis) <> 'z00.0-khám sức khỏe tổng quát'
