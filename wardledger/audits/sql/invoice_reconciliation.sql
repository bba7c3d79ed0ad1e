WITH compared AS (
    SELECT
        coalesce(i.invoice_id, l.invoice_id) AS invoice_id,
        i.invoice_id IS NULL AS missing,
        coalesce(invoice_type = 1 AND cancelled = 0, false) AS valid,
        invoice_total,
        coalesce(sum(patient_amount), 0)::DECIMAL(28, 2) AS line_amount,
        count(l.invoice_id) AS line_count
    FROM invoices i FULL JOIN (FROM service_lines WHERE invoice_id <> 0) l ON l.invoice_id = i.invoice_id
    GROUP BY ALL
)
SELECT
    invoice_id,
    CASE
        WHEN missing THEN 'missing_invoice' WHEN NOT valid THEN 'invalid_invoice' WHEN line_count = 0 THEN 'no_lines'
        WHEN invoice_total IS DISTINCT FROM line_amount THEN 'total_differs'
    END AS finding,
    invoice_total, line_amount, line_count
FROM compared
WHERE (valid OR line_count > 0) AND finding IS NOT NULL
