-- uses: cashed_bills
FROM cashed_bills
