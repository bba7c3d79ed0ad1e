SELECT day::DATE AS day FROM generate_series(DATE '2025-01-01', DATE '2026-01-31', INTERVAL 1 DAY) days(day)
