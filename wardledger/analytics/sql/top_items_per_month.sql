-- uses: charged_lines, pharmacy_sales
WITH sold AS (
    SELECT 'service' AS ledger, performed_at::DATE AS day, service_code AS item_code, net::DECIMAL(38, 4) AS amount
    FROM charged_lines
    UNION ALL
    SELECT 'pharmacy', service_day, item_code, coalesce(amount, 0) FROM pharmacy_sales
),
items AS (
    SELECT ledger, date_trunc('month', day)::DATE AS month_start, item_code, count(*) AS line_count,
        sum(amount) AS amount
    FROM sold WHERE item_code IS NOT NULL AND day NOT IN ('0001-01-01', '2001-01-01')
    GROUP BY ALL
)
SELECT
    ledger, month_start,
    row_number() OVER (PARTITION BY ledger, month_start ORDER BY amount DESC, item_code)::INTEGER AS item_rank,
    item_code, line_count, amount
FROM items
QUALIFY item_rank <= 10
