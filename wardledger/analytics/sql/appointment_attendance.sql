-- uses: visits
WITH due AS (
    SELECT DISTINCT encounter_id, due_at::DATE AS due_day FROM appointments
    WHERE due_day NOT IN ('0001-01-01', '2001-01-01')
)
SELECT
    due.encounter_id,
    due_day,
    booking.patient_id,
    later.encounter_id AS return_encounter_id,
    (later.admission_day - due_day)::INTEGER AS days_late,
    CASE WHEN days_late IS NOT NULL THEN 'kept' WHEN due_day + 7 > DATE '2026-01-31' THEN 'open' ELSE 'missed' END
        AS outcome
FROM due
JOIN visits booking USING (encounter_id)
LEFT JOIN visits later
    ON later.patient_id = booking.patient_id AND later.admitted_at > booking.admitted_at
    AND later.admission_day BETWEEN due_day - 7 AND due_day + 7
QUALIFY 1 = row_number() OVER (
    PARTITION BY due.encounter_id, due_day ORDER BY abs(days_late), later.admitted_at, later.encounter_id
)
