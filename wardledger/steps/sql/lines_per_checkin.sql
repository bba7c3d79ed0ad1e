SELECT l.encounter_id, service_id, performed_at, coalesce(checkins, 0) AS checkins
FROM service_lines l
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY encounter_id, received_at::DATE) AS checkins FROM receptions) r
    ON r.encounter_id = l.encounter_id AND received_at::DATE = performed_at::DATE
