SELECT
    encounter_id,
    if(paid_flag = 1, 'Đã nộp', 'Chưa nộp') AS service_status,
    if(approved_flag = 1, 'Đã nộp', 'Chưa nộp') AS pharmacy_status
FROM encounters
UNION ALL BY NAME
SELECT encounter_id, bill_id, if(cashed_at <> TIMESTAMP '0001-01-01', 'Đã nộp', 'Chưa nộp') AS bill_status
FROM pharmacy_bills
