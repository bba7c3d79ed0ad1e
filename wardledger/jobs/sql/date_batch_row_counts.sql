WITH batches AS (
    SELECT
        row_number() OVER (ORDER BY first_day)::INTEGER AS batch_no,
        first_day::DATE AS batch_start,
        least(first_day::DATE + 4, DATE '2026-02-12') AS batch_end
    FROM generate_series(DATE '2025-01-01', DATE '2026-02-12', INTERVAL 5 DAY) starts(first_day)
)
SELECT
    *,
    (SELECT count(*) FROM encounters WHERE admitted_at::DATE BETWEEN batch_start AND batch_end) AS encounter_count,
    (SELECT count(*) FROM service_lines WHERE performed_at::DATE BETWEEN batch_start AND batch_end) AS line_count,
    (SELECT count(*) FROM pharmacy_bills WHERE billed_at::DATE BETWEEN batch_start AND batch_end) AS bill_count
FROM batches
