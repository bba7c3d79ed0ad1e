WITH RECURSIVE holders AS (
    SELECT DISTINCT patient_id, regexp_replace(phone, '[^0-9]', '', 'g') AS number
    FROM encounters
    WHERE patient_id IS NOT NULL AND length(number) >= 9 AND number <> repeat(number[1], length(number))
),
reached AS (
    SELECT patient_id, patient_id AS member FROM encounters WHERE patient_id IS NOT NULL
    UNION
    SELECT reached.patient_id, other.patient_id
    FROM reached JOIN holders own ON own.patient_id = member JOIN holders other ON other.number = own.number
)
SELECT patient_id, min(member) AS household_id, count(*) AS household_size FROM reached GROUP BY patient_id
