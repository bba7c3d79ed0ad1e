SELECT chunk_no, count(*) AS row_count, min(invoice_id) AS first_invoice_id, max(invoice_id) AS last_invoice_id
FROM (SELECT invoice_id, (row_number() OVER (ORDER BY invoice_id) + 999) // 1000 AS chunk_no FROM invoices)
GROUP BY chunk_no
