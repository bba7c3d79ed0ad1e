-- uses: first_treatments
SELECT chart_id, treatment_id FROM first_treatments
