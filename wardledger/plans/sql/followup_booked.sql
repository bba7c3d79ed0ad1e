-- uses: calls_by_period
SELECT * EXCLUDE (period, booked) FROM calls_by_period WHERE period = 'year' AND booked
