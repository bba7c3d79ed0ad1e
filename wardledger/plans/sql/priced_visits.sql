-- uses: visits, charged_lines
SELECT v.*, (SELECT coalesce(sum(net), 0) FROM charged_lines l WHERE l.encounter_id = v.encounter_id) AS net
FROM visits v
