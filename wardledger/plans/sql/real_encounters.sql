-- Encounters with null in place of placeholder times.
SELECT * REPLACE (
    if(admitted_at::DATE IN ('0001-01-01', '2001-01-01'), NULL, admitted_at) AS admitted_at,
    if(discharged_at::DATE IN ('0001-01-01', '2001-01-01'), NULL, discharged_at) AS discharged_at,
    if(approved_at::DATE IN ('0001-01-01', '2001-01-01'), NULL, approved_at) AS approved_at
)
FROM encounters
