WITH links (child_table, child_column, parent, ids) AS (
    SELECT 'service_lines', 'encounter_id', 'encounters', list(encounter_id) FROM service_lines
    UNION ALL SELECT 'service_lines', 'chart_id', 'charts', list(chart_id) FROM service_lines
    UNION ALL SELECT 'service_lines', 'invoice_id', 'invoices', list(invoice_id) FROM service_lines
    UNION ALL SELECT 'treatments', 'encounter_id', 'encounters', list(encounter_id) FROM treatments
    UNION ALL SELECT 'treatments', 'chart_id', 'charts', list(chart_id) FROM treatments
    UNION ALL SELECT 'appointments', 'encounter_id', 'encounters', list(encounter_id) FROM appointments
    UNION ALL SELECT 'appointments', 'chart_id', 'charts', list(chart_id) FROM appointments
    UNION ALL SELECT 'pharmacy_bills', 'encounter_id', 'encounters', list(encounter_id) FROM pharmacy_bills
    UNION ALL SELECT 'pharmacy_bills', 'treatment_id', 'treatments', list(treatment_id) FROM pharmacy_bills
    UNION ALL SELECT 'pharmacy_lines', 'bill_id', 'bills', list(bill_id) FROM pharmacy_lines
    UNION ALL SELECT 'receptions', 'encounter_id', 'encounters', list(encounter_id) FROM receptions
    UNION ALL SELECT 'exams', 'chart_id', 'charts', list(chart_id) FROM exams
    UNION ALL SELECT 'encounters', 'exam_chart_id', 'charts', list(exam_chart_id) FROM encounters
),
existing (parent, known) AS (
    SELECT 'encounters', encounter_id FROM encounters
    UNION ALL SELECT 'charts', chart_id FROM charts
    UNION ALL SELECT 'invoices', invoice_id FROM invoices
    UNION ALL SELECT 'treatments', treatment_id FROM treatments
    UNION ALL SELECT 'bills', bill_id FROM pharmacy_bills
),
used AS (SELECT child_table, child_column, coalesce(id, 0) AS id FROM (SELECT *, unnest(ids) AS id FROM links))
SELECT
    child_table,
    child_column,
    count(id) AS row_count,
    count(*) FILTER (id = 0) AS unset_rows,
    count(*) FILTER (id <> 0 AND known IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (id <> 0 AND known IS NULL) AS orphan_ids
FROM links
LEFT JOIN used USING (child_table, child_column)
LEFT JOIN existing ON existing.parent = links.parent AND known = id
GROUP BY ALL
