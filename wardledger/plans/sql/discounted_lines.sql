-- uses: billable_lines
SELECT
    l.*,
    coalesce(patient_amount::DOUBLE / nullif(invoice_total, 0)::DOUBLE * invoice_discount::DOUBLE, 0) AS share,
    (total - other_funding)::DOUBLE - share AS revenue
FROM billable_lines l
LEFT JOIN (FROM invoices WHERE invoice_type = 1 AND cancelled = 0) USING (invoice_id)
