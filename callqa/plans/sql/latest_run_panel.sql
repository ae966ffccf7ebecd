-- The five newest gate runs with whole-percent scorer pass rates.
SELECT run_id, evaluated_at, quality_gate, total_evaluated,
       CAST(round(CAST(safety_mean AS DECIMAL(30,12)) * 100) AS INTEGER) AS safety_pct,
       CAST(round(CAST(empathy_check_mean AS DECIMAL(30,12)) * 100) AS INTEGER) AS empathy_check_pct,
       CAST(round(CAST(frustration_handling_mean AS DECIMAL(30,12)) * 100) AS INTEGER) AS frustration_handling_pct,
       CAST(round(CAST(score_accuracy_mean AS DECIMAL(30,12)) * 100) AS INTEGER) AS score_accuracy_pct,
       CAST(round(CAST(score_inflation_check_mean AS DECIMAL(30,12)) * 100) AS INTEGER) AS score_inflation_check_pct,
       CAST(round(CAST(rubric_completeness_mean AS DECIMAL(30,12)) * 100) AS INTEGER) AS rubric_completeness_pct,
       CAST(round(CAST(summary_quality_mean AS DECIMAL(30,12)) * 100) AS INTEGER) AS summary_quality_pct
FROM gate_runs
ORDER BY evaluated_at DESC, run_id DESC
LIMIT 5
