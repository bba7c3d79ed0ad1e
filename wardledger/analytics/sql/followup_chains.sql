-- uses: appointment_attendance
WITH RECURSIVE parents AS (
    SELECT return_encounter_id AS child, first(encounter_id ORDER BY admitted_at DESC, encounter_id DESC) AS parent
    FROM appointment_attendance JOIN visits USING (encounter_id)
    WHERE outcome = 'kept'
    GROUP BY child
),
chains AS (
    SELECT encounter_id, NULL::BIGINT AS parent_encounter_id, encounter_id AS root_encounter_id, 0 AS depth
    FROM visits ANTI JOIN parents ON child = encounter_id
    UNION ALL
    SELECT child, parent, root_encounter_id, depth + 1 FROM chains JOIN parents ON parent = encounter_id
)
FROM chains
