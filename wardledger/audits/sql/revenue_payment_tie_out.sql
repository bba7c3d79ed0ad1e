-- uses: discounted_lines, encounter_specialty, payment_service_ledger
SELECT
    date_trunc('month', p.admission_day)::DATE AS month_start,
    s.service_specialty AS revenue_specialty,
    p.specialty AS payment_specialty,
    count(*) AS line_count,
    count(DISTINCT l.encounter_id) AS encounter_count,
    coalesce(sum(revenue), 0) AS report_revenue,
    coalesce(sum(total - other_funding), 0)::DECIMAL(28, 2) AS payment_revenue,
    coalesce(sum(share) FILTER (revenue IS NOT NULL), 0) AS invoice_discounts
FROM discounted_lines l
JOIN encounter_specialty s USING (encounter_id)
JOIN (SELECT DISTINCT encounter_id, admission_day, specialty FROM payment_service_ledger) p USING (encounter_id)
LEFT JOIN receptions desk ON desk.encounter_id = l.encounter_id AND received_at::DATE = performed_at::DATE
GROUP BY ALL
