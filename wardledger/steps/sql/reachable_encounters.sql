SELECT encounter_id, phone FROM encounters WHERE replace(phone, ' ', '') <> ''
