SELECT chart_id, min(visit_reason) AS visit_reason FROM charts LEFT JOIN exams USING (chart_id) GROUP BY chart_id
