SELECT encounter_id, total - other_funding AS revenue, other_funding AS discount, total, insurer_pay, co_pay, self_pay
FROM service_lines
