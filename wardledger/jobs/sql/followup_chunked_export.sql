-- uses: patient_followup
WITH numbered AS (
    SELECT visit_day, encounter_id, row_number() OVER (ORDER BY visit_day NULLS LAST, encounter_id) AS position
    FROM patient_followup
)
SELECT
    (position + 999) // 1000 AS chunk_no,
    count(*) AS row_count,
    first(visit_day ORDER BY position) AS first_visit_day,
    first(encounter_id ORDER BY position) AS first_encounter_id,
    last(visit_day ORDER BY position) AS last_visit_day,
    last(encounter_id ORDER BY position) AS last_encounter_id
FROM numbered
GROUP BY chunk_no
