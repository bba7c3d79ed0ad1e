-- uses: pharmacy_sales
WITH bills AS (
    SELECT
        bill_id,
        date_trunc('month', billed_at)::DATE AS month_start,
        if(retail, 'retail', 'prescribed') AS channel,
        count(*) AS lines,
        sum(if(amount > 0, amount, 0)) AS takings,
        sum(if(amount < 0, amount, 0)) AS refunds
    FROM pharmacy_sales WHERE service_day NOT IN ('0001-01-01', '2001-01-01')
    GROUP BY ALL
)
SELECT
    month_start, channel, count(*) AS bill_count, sum(lines)::BIGINT AS line_count,
    sum(takings) AS sold, sum(refunds) AS returned,
    list_sort(list(takings + refunds))[(count(*) + 1) // 2] AS median_bill
FROM bills
GROUP BY month_start, channel
