-- uses: bookings_of_period
SELECT encounter_id FROM encounters ANTI JOIN bookings_of_period USING (encounter_id)
