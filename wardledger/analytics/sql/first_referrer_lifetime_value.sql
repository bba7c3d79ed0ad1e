-- uses: priced_visits, pharmacy_sales
WITH patients AS (
    SELECT
        nullif(first(referrer_id ORDER BY admitted_at, encounter_id), 0) AS referrer_id,
        count(*) AS visit_total, sum(net) AS net, sum(bought) AS bought
    FROM priced_visits
    LEFT JOIN (SELECT encounter_id, sum(amount) AS bought FROM pharmacy_sales GROUP BY encounter_id)
        USING (encounter_id)
    GROUP BY patient_id
)
SELECT
    referrer_id,
    count(*) AS patient_count,
    count(*) FILTER (visit_total >= 2) AS returning_count,
    sum(visit_total)::BIGINT AS visit_count,
    sum(net)::DECIMAL(28, 2) AS service_net,
    coalesce(sum(bought), 0) AS pharmacy_amount,
    (service_net + pharmacy_amount)::DOUBLE / patient_count AS value_per_patient
FROM patients
GROUP BY referrer_id
