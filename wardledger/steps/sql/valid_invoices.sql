FROM invoices WHERE invoice_type = 1 AND cancelled = 0
