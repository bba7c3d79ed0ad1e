SELECT * FROM service_lines WHERE quantity > 0 AND performed_at::DATE NOT IN ('0001-01-01', '2001-01-01')
