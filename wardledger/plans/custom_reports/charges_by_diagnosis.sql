-- What the admissions of the period were charged, by main diagnosis. A template for reports that join large tables.
-- scope: encounters by admitted_at
-- scope: service_lines by encounters.encounter_id
-- scope: charts by service_lines.chart_id
SELECT
    e.main_icd10,
    count(DISTINCT e.encounter_id) AS encounter_count,
    sum(l.total - l.other_funding) AS net
FROM encounters AS e
JOIN service_lines AS l ON l.encounter_id = e.encounter_id
LEFT JOIN charts AS c ON c.chart_id = l.chart_id
WHERE CAST(e.admitted_at AS DATE) BETWEEN :period_start AND :period_end
    AND l.quantity <> 0
    AND c.status IS DISTINCT FROM 0
GROUP BY ALL
