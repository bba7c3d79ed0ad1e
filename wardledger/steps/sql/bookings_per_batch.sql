-- uses: recorded_batches
SELECT
    row_number() OVER (ORDER BY batch_start)::INTEGER AS batch_no,
    *,
    (SELECT count(*) FROM appointments WHERE created_at::DATE BETWEEN batch_start AND batch_end) AS booking_count
FROM recorded_batches
