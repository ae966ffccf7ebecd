-- Gate runs below 80% within-1-point agreement, with the change from the previous run.
SELECT run_id, evaluated_at, pct_within_1_point, previous_pct,
       pct_within_1_point - previous_pct AS change
FROM (
  SELECT run_id, evaluated_at, pct_within_1_point,
         lag(pct_within_1_point) OVER (ORDER BY evaluated_at, run_id) AS previous_pct
  FROM gate_runs
) r
WHERE pct_within_1_point IS NOT NULL AND pct_within_1_point < 80.0
ORDER BY evaluated_at, run_id
