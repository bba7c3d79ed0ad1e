-- uses: real_encounters
WITH counted AS (
    SELECT
        if(age BETWEEN 0 AND 119, age // 10 * 10, NULL)::INTEGER AS age_band,
        CASE gender_code WHEN 1 THEN 'Nam' WHEN 2 THEN 'Nữ' ELSE '' END AS gender,
        main_icd10,
        count(*) AS encounter_count
    FROM (SELECT *, year(admitted_at) - birth_year AS age FROM real_encounters)
    WHERE admitted_at IS NOT NULL AND main_icd10 <> ''
    GROUP BY ALL
)
SELECT
    age_band, gender,
    row_number() OVER (PARTITION BY age_band, gender ORDER BY encounter_count DESC, main_icd10)::INTEGER
        AS diagnosis_rank,
    main_icd10, encounter_count,
    encounter_count / sum(encounter_count) OVER (PARTITION BY age_band, gender) AS group_share
FROM counted
QUALIFY diagnosis_rank <= 5
