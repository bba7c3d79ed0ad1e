-- uses: charged_lines
SELECT
    strategy, period_start, period_end,
    count(DISTINCT e.encounter_id) AS encounter_count,
    count(net) AS line_count,
    coalesce(sum(net), 0)::DECIMAL(28, 2) AS net
FROM (VALUES
    ('today_only', DATE '2026-01-15', DATE '2026-01-15'),
    ('month_to_date', DATE '2026-01-01', DATE '2026-01-15'),
    ('previous_month', DATE '2025-12-01', DATE '2025-12-31'),
    ('unset', DATE '2026-01-01', DATE '2026-01-15'),
    ('weekly', DATE '2026-01-15', DATE '2026-01-15')
) periods(strategy, period_start, period_end)
LEFT JOIN encounters e ON admitted_at::DATE BETWEEN period_start AND period_end
LEFT JOIN charged_lines l ON l.encounter_id = e.encounter_id
GROUP BY ALL
