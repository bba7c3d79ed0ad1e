WITH judged AS (
    SELECT
        total,
        CASE
            WHEN e.encounter_id IS NULL THEN 'no_encounter'
            WHEN performed_at IS NULL OR performed_at::DATE IN ('0001-01-01', '2001-01-01') THEN 'no_time'
            WHEN list_count([quantity, total, other_funding, insurer_pay, co_pay, self_pay]) < 6 THEN 'missing_amount'
            WHEN total <> other_funding + insurer_pay + co_pay + self_pay THEN 'unbalanced'
            ELSE 'ok'
        END AS found
    FROM service_lines l LEFT JOIN encounters e ON e.encounter_id = l.encounter_id
)
SELECT verdict, count(found) AS line_count, coalesce(sum(total), 0)::DECIMAL(28, 2) AS total_amount
FROM unnest(['no_encounter', 'no_time', 'missing_amount', 'unbalanced', 'ok']) verdicts(verdict)
LEFT JOIN judged ON found = verdict
GROUP BY verdict
