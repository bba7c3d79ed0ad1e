SELECT * REPLACE (
    strftime(billed_at, '%Y-%m-%d') AS billed_at,
    strftime(cashed_at, '%Y-%m-%d') AS cashed_at,
    strftime(finished_at, '%Y-%m-%d') AS finished_at
)
FROM pharmacy_bills
