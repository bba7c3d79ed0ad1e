-- uses: billable_lines
SELECT encounter_id, chart_id, service_id, quantity, total FROM billable_lines
