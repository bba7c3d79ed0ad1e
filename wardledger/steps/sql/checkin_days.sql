SELECT *, received_at::DATE AS checkin_day FROM receptions
