WITH stored (table_name, record) AS (
    SELECT 'encounters', to_json(t) FROM encounters t
    UNION ALL SELECT 'service_lines', to_json(t) FROM service_lines t
    UNION ALL SELECT 'treatments', to_json(t) FROM treatments t
    UNION ALL SELECT 'charts', to_json(t) FROM charts t
    UNION ALL SELECT 'exams', to_json(t) FROM exams t
    UNION ALL SELECT 'invoices', to_json(t) FROM invoices t
    UNION ALL SELECT 'receptions', to_json(t) FROM receptions t
    UNION ALL SELECT 'pharmacy_bills', to_json(t) FROM pharmacy_bills t
    UNION ALL SELECT 'pharmacy_lines', to_json(t) FROM pharmacy_lines t
    UNION ALL SELECT 'appointments', to_json(t) FROM appointments t
    UNION ALL SELECT 'lookups', to_json(t) FROM lookups t
    UNION ALL SELECT 'sales_assignments', to_json(t) FROM sales_assignments t
),
cells AS (
    SELECT table_name, column_name, record ->> column_name AS value
    FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM stored)
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (
        CASE
            WHEN suffix(column_name, '_at') OR prefix(column_name, 'valid_')
                THEN left(value, 10) IN ('0001-01-01', '2001-01-01')
            WHEN suffix(column_name, '_id') THEN value = '0'
            ELSE trim(value, ' ') = ''
        END
    ) AS placeholder_count
FROM cells
GROUP BY ALL
