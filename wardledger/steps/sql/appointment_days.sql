SELECT encounter_id, strftime(due_at, '%Y-%m-%d') AS appointment_day FROM appointments
