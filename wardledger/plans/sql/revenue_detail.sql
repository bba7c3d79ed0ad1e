-- uses: revenue_history
FROM revenue_history WHERE year(admission_day) = 2025
