-- The newest gate run and whether reports may be released.
SELECT run_id, evaluated_at, quality_gate, quality_gate = 'PASS' AS released
FROM gate_runs
ORDER BY evaluated_at DESC, run_id DESC
LIMIT 1
