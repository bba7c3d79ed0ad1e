-- uses: recorded_batches
FROM receptions JOIN recorded_batches ON received_at::DATE BETWEEN batch_start AND batch_end
