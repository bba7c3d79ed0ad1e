-- uses: cashed_bills
FROM pharmacy_lines SEMI JOIN cashed_bills USING (bill_id)
