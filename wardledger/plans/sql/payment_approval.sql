-- uses: payment_service_ledger, payment_pharmacy_ledger
SELECT
    l.* EXCLUDE (referrer_code, revenue, insurer_pay),
    sum(l.revenue) AS revenue,
    sum(l.insurer_pay) AS insurer_pay,
    sum(l.revenue) - sum(l.insurer_pay) AS non_insured_revenue,
    a.sales_owner
FROM (FROM payment_service_ledger UNION ALL FROM payment_pharmacy_ledger) l
LEFT JOIN sales_assignments a
    ON a.referrer_code = l.referrer_code AND a.referrer_group = l.referrer_group
    AND a.valid_from <= l.admission_day AND l.admission_day <= coalesce(a.valid_to, DATE '2025-12-31')
WHERE coalesce(year(l.approval_day), 2025) = 2025
GROUP BY ALL
