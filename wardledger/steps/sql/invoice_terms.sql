-- uses: valid_invoices
SELECT invoice_id, patient_amount, invoice_total, invoice_discount
FROM service_lines LEFT JOIN valid_invoices USING (invoice_id)
