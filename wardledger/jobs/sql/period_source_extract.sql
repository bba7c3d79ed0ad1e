-- uses: run_default_reports, cashed_bills
WITH days AS (
    SELECT DATE '2025-12-01' + range::INTEGER FROM range(20)
), admitted AS (
    SELECT encounter_id FROM encounters WHERE admitted_at::DATE IN (FROM days) UNION SELECT 0
), earning_lines AS (
    FROM service_lines SEMI JOIN admitted USING (encounter_id)
), earning_bills AS (
    FROM cashed_bills WHERE if(encounter_id <> 0, encounter_id IN (FROM admitted), billed_at::DATE IN (FROM days))
), credited_charts AS (
    SELECT chart_id FROM earning_lines
    UNION SELECT chart_id FROM treatments SEMI JOIN earning_bills USING (treatment_id)
), approvable AS (
    SELECT encounter_id FROM encounters
    WHERE encounter_id = 0 OR approved_at IS NULL OR approved_at::DATE IN ('0001-01-01', '2001-01-01')
        OR approved_at::DATE IN (FROM days)
), approvable_lines AS (
    FROM service_lines SEMI JOIN approvable USING (encounter_id)
), approvable_bills AS (
    FROM pharmacy_bills b
    WHERE if(
        encounter_id = 0,
        finished_at IS NULL OR finished_at::DATE = '0001-01-01' OR finished_at::DATE IN (FROM days)
            OR list_has_any([room_id, performing_room_id], [65, 110, 270, 271, 272]),
        encounter_id IN (FROM approvable) OR NOT EXISTS (FROM encounters e WHERE e.encounter_id = b.encounter_id)
    )
), new_bookings AS (
    FROM appointments WHERE created_at::DATE IN (FROM days)
), called AS (
    FROM encounters WHERE admitted_at::DATE IN (FROM days) OR encounter_id IN (SELECT encounter_id FROM new_bookings)
), called_lines AS (
    FROM service_lines SEMI JOIN called USING (encounter_id)
), staged(position, table_name, staged_rows) AS (
    SELECT 1, 'encounters', count(*) FROM encounters SEMI JOIN admitted USING (encounter_id)
    UNION ALL SELECT 1, 'receptions', count(*) FROM receptions SEMI JOIN admitted USING (encounter_id)
    UNION ALL SELECT 1, 'service_lines', count(*) FROM earning_lines
    UNION ALL SELECT 1, 'charts', count(*) FROM charts SEMI JOIN earning_lines USING (chart_id)
    UNION ALL SELECT 1, 'invoices', count(*) FROM invoices SEMI JOIN earning_lines USING (invoice_id)
    UNION ALL SELECT 1, 'treatments', count(*) FROM treatments SEMI JOIN credited_charts USING (chart_id)
    UNION ALL SELECT 1, 'pharmacy_bills', count(*) FROM earning_bills
    UNION ALL SELECT 1, 'pharmacy_lines', count(*) FROM pharmacy_lines SEMI JOIN earning_bills USING (bill_id)

    UNION ALL SELECT 2, 'encounters', count(*) FROM approvable
    UNION ALL SELECT 2, 'service_lines', count(*) FROM approvable_lines
    UNION ALL SELECT 2, 'charts', count(*) FROM charts SEMI JOIN approvable_lines USING (chart_id)
    UNION ALL SELECT 2, 'pharmacy_bills', count(*) FROM approvable_bills
    UNION ALL SELECT 2, 'pharmacy_lines', count(*)
    FROM pharmacy_lines SEMI JOIN approvable_bills USING (bill_id) SEMI JOIN cashed_bills USING (bill_id)
    UNION ALL SELECT 2, 'receptions', count(*) FROM receptions
    WHERE encounter_id IN (FROM approvable UNION SELECT encounter_id FROM approvable_bills)

    UNION ALL SELECT 3, 'encounters', count(*) FROM called
    UNION ALL SELECT 3, 'service_lines', count(*) FROM called_lines
    UNION ALL SELECT 3, 'treatments', count(*) FROM treatments SEMI JOIN called USING (encounter_id)
    UNION ALL SELECT 3, 'exams', count(*) FROM exams SEMI JOIN called ON chart_id = exam_chart_id
    UNION ALL SELECT 3, 'appointments', count(*) FROM appointments
    WHERE created_at::DATE IN (FROM days) OR chart_id IN (SELECT exam_chart_id FROM called)
    UNION ALL SELECT 3, 'charts', count(*) FROM charts
    WHERE chart_id IN (
        SELECT exam_chart_id FROM called UNION SELECT chart_id FROM new_bookings SEMI JOIN called USING (encounter_id)
    )
    UNION ALL SELECT 3, 'pharmacy_lines', count(*) FROM (SELECT DISTINCT medicine_id, medicine_name FROM pharmacy_lines)
    WHERE medicine_id IN (SELECT service_id FROM called_lines WHERE drug_master_id IS NOT NULL AND drug_quantity > 0)

    UNION ALL SELECT unnest([1, 2, 3]), 'lookups', count(*) FROM lookups
    UNION ALL SELECT unnest([1, 2]), 'sales_assignments', count(*) FROM sales_assignments
)
SELECT report, table_name, staged_rows, row_count AS report_rows FROM staged JOIN run_default_reports USING (position)
