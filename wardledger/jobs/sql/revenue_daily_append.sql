-- uses: revenue_detail
SELECT r.*
FROM revenue_detail r
JOIN unnest(['2025-12-01', '2025-12-02', '2025-12-03', '2025-12-03']::DATE[]) runs(run_day) ON admission_day = run_day
