-- uses: pharmacy_dates
FROM pharmacy_dates
