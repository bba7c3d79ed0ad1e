FROM (VALUES
    ('year', DATE '2025-01-01', DATE '2025-12-31'),
    ('november', DATE '2025-11-01', DATE '2025-11-30'),
    ('december', DATE '2025-12-01', DATE '2025-12-31'),
    ('december 1', DATE '2025-12-01', DATE '2025-12-01'),
    ('december 1 to 3', DATE '2025-12-01', DATE '2025-12-03'),
    ('december to date', DATE '2025-12-01', DATE '2025-12-20')
) periods(period, first_day, last_day)
