-- uses: billable_lines
WITH counted AS (
    SELECT encounter_id, 'service' AS kind, patient_amount::DECIMAL(38, 4) AS amount, (paid_flag = 1) IS TRUE AS paid
    FROM billable_lines JOIN encounters USING (encounter_id)
    UNION ALL
    SELECT encounter_id, 'pharmacy', price::DECIMAL(36, 2) * quantity, (cashed_at <> TIMESTAMP '0001-01-01') IS TRUE
    FROM pharmacy_lines JOIN pharmacy_bills USING (bill_id)
    WHERE cancelled = 0
)
SELECT
    encounter_id, patient_code, patient_name, phone,
    count(*) FILTER (NOT paid) AS unpaid_line_count,
    coalesce(sum(amount) FILTER (NOT paid AND kind = 'service'), 0) AS unpaid_services,
    coalesce(sum(amount) FILTER (NOT paid AND kind = 'pharmacy'), 0) AS unpaid_pharmacy,
    coalesce(sum(amount) FILTER (paid), 0) AS paid_amount
FROM counted LEFT JOIN encounters USING (encounter_id)
GROUP BY ALL
HAVING NOT bool_and(paid)
