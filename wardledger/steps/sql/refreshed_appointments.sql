FROM appointments
