SELECT
    encounter_id, group_id, sum(total - other_funding) AS revenue, sum(l.insurer_pay) AS insurer_pay,
    revenue - sum(l.insurer_pay) AS non_insured_revenue
FROM service_lines l
GROUP BY encounter_id, group_id
