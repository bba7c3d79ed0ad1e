-- uses: charged_lines
WITH mix AS (
    SELECT
        date_trunc('month', performed_at)::DATE AS month_start,
        group_id,
        sum(coalesce(insurer_pay, 0))::DECIMAL(28, 2) AS insurer_pay,
        sum(if(e.payer_code = 1, coalesce(co_pay, 0) + coalesce(self_pay, 0), 0))::DECIMAL(28, 2)
            AS insured_patient_pay,
        sum(if(e.payer_code = 1, 0, coalesce(co_pay, 0) + coalesce(self_pay, 0)))::DECIMAL(28, 2)
            AS uninsured_patient_pay,
        sum(coalesce(other_funding, 0))::DECIMAL(28, 2) AS other_funding
    FROM charged_lines JOIN encounters e USING (encounter_id)
    WHERE dated
    GROUP BY ALL
)
SELECT
    *,
    insurer_pay::DOUBLE / nullif(insurer_pay + insured_patient_pay + uninsured_patient_pay + other_funding, 0)::DOUBLE
        AS insurer_share
FROM mix
