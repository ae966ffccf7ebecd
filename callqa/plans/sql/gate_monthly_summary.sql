-- Monthly pass rate and mean agreement of the gate history.
SELECT CAST(date_trunc('month', CAST(timezone('UTC', evaluated_at) AS DATE)) AS DATE) AS month,
       count(*) AS runs,
       count(*) FILTER (WHERE quality_gate = 'PASS') AS passed,
       ((2000 * (count(*) FILTER (WHERE quality_gate = 'PASS'))::HUGEINT + count(*)) // (2 * count(*))) / 10.0 AS pass_rate_pct,
       CASE WHEN count(pct_within_1_point) > 0 THEN
         ((20 * sum(round(pct_within_1_point * 1000000)::HUGEINT) + count(pct_within_1_point) * 1000000)
           // (2 * count(pct_within_1_point) * 1000000)) / 10.0 END AS avg_pct_within_1_point
FROM gate_runs GROUP BY 1 ORDER BY month
