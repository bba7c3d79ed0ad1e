-- Quotients are compared to nine places, so that exactly three times the median is not an outlier.
WITH priced AS (
    SELECT
        encounter_id, service_id, performed_at::DATE AS service_day, quantity, total,
        total::DOUBLE / quantity::DOUBLE AS unit_price
    FROM service_lines WHERE quantity > 0 AND total > 0
),
medians AS (
    SELECT service_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price FROM priced GROUP BY service_id
)
SELECT priced.*, median_price
FROM priced JOIN medians USING (service_id)
WHERE round(greatest(unit_price / median_price, median_price / unit_price), 9) > 3
