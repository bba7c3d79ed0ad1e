SELECT id_column, id_value, count(*) AS line_estimate
FROM (UNPIVOT service_lines ON encounter_id, service_id, referrer_id INTO NAME id_column VALUE id_value)
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM service_lines)
