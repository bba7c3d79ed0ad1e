SELECT
    bill_id, (price::DECIMAL(19, 2) * quantity)::DOUBLE AS revenue, 0::DOUBLE AS discount, revenue AS total,
    0::DOUBLE AS insurer_pay, 0::DOUBLE AS co_pay, revenue AS self_pay
FROM pharmacy_lines
