SELECT first_day::DATE AS batch_start, least(first_day::DATE + 4, DATE '2026-01-31') AS batch_end
FROM generate_series(DATE '2025-01-01', DATE '2026-01-31', INTERVAL 5 DAY) starts(first_day)
