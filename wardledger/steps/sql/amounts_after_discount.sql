-- uses: valid_invoices
SELECT
    invoice_id,
    coalesce(patient_amount::DOUBLE / nullif(invoice_total, 0)::DOUBLE * invoice_discount::DOUBLE, 0) AS share,
    (total - other_funding)::DOUBLE - share AS revenue,
    self_pay::DOUBLE - share AS self_pay
FROM service_lines LEFT JOIN valid_invoices USING (invoice_id)
