SELECT encounter_id, trim(phone, ' ') AS phone FROM encounters
