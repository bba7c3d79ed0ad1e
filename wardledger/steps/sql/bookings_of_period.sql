FROM appointments WHERE year(created_at) = 2025
