-- uses: pharmacy_sales
WITH RECURSIVE members AS (
    SELECT DISTINCT bill_id, medicine_id FROM pharmacy_sales WHERE quantity > 0 AND medicine_id IS NOT NULL
),
baskets AS (SELECT count(DISTINCT bill_id) AS n FROM members),
contained AS (
    SELECT bill_id, [medicine_id] AS medicine_ids FROM members
    UNION ALL
    SELECT bill_id, list_append(medicine_ids, medicine_id) AS larger
    FROM contained JOIN members USING (bill_id)
    WHERE medicine_id > medicine_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY larger) >= greatest(3, (SELECT n / 1000 FROM baskets))
)
SELECT
    medicine_ids, len(medicine_ids)::INTEGER AS set_size, count(*) AS basket_count,
    count(*) / (SELECT n FROM baskets) AS support
FROM contained
WHERE len(medicine_ids) > 1
GROUP BY medicine_ids
