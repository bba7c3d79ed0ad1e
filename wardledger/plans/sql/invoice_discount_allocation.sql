-- uses: discounted_lines
SELECT
    encounter_id,
    invoice_id,
    performed_at::DATE AS service_day,
    service_code AS item_code,
    share,
    revenue,
    other_funding::DOUBLE AS discount,
    total::DOUBLE AS total,
    insurer_pay::DOUBLE AS insurer_pay,
    co_pay::DOUBLE AS co_pay,
    self_pay::DOUBLE - share AS self_pay
FROM discounted_lines
