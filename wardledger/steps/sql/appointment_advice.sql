SELECT chart_id, encounter_id, due_at, advice FROM appointments LEFT JOIN charts USING (chart_id)
