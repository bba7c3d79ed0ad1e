-- uses: visits_by_room
FROM visits_by_room WHERE admission_day BETWEEN '2025-12-01' AND '2025-12-31'
