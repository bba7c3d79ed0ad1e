FROM invoices
