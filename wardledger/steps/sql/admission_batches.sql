-- uses: recorded_batches
SELECT encounter_id, batch_start, batch_end
FROM encounters JOIN recorded_batches ON admitted_at::DATE BETWEEN batch_start AND batch_end
