SELECT
    'THUOC' AS item_class, medicine_code, price::DOUBLE AS price, quantity::DOUBLE AS quantity,
    NULL::VARCHAR AS discount_reason
FROM pharmacy_lines
