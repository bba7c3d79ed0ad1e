-- uses: cashed_bills
SELECT
    bill_id,
    if(b.encounter_id <> 0, admitted_at, billed_at)::DATE AS admission_day,
    CASE WHEN finished_at::DATE IS DISTINCT FROM DATE '0001-01-01' THEN
        nullif(nullif(if(b.encounter_id = 0, finished_at, discharged_at)::DATE, DATE '0001-01-01'), DATE '2001-01-01')
    END AS discharge_day,
    nullif(
        if(b.encounter_id = 0, finished_at::DATE, nullif(approved_at::DATE, DATE '2001-01-01')), DATE '0001-01-01'
    ) AS approval_day
FROM cashed_bills b LEFT JOIN encounters USING (encounter_id)
