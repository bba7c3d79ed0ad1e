SELECT * FROM pharmacy_bills WHERE cancelled = 0 AND cashed_at <> TIMESTAMP '0001-01-01 00:00:00'
