-- uses: revenue_history
SELECT encounter_id, service_day, item_code, revenue FROM revenue_history
