SELECT
    encounter_id,
    main_icd10 || '-' || main_diagnosis AS main_diagnosis,
    other_icd10 || '-' || other_diagnosis AS other_diagnosis
FROM encounters
