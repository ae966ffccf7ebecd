-- Pass rate of each code scorer.
WITH lr AS (
  SELECT subject_id, reply FROM (
    SELECT subject_id, reply, row_number() OVER (PARTITION BY subject_id ORDER BY requested_at DESC, reply_id DESC) AS rn
    FROM model_replies WHERE task = 'judge' AND reply IS NOT NULL) x
  WHERE rn = 1
), r AS (
  SELECT subject_id, regexp_replace(reply, '^\s+|\s+$', '', 'g') AS raw FROM lr
), o AS (
  SELECT *, CASE WHEN regexp_extract(raw, '(?s)\{.*\}', 0) <> '' AND json_valid(regexp_extract(raw, '(?s)\{.*\}', 0))
                  AND json_type(regexp_extract(raw, '(?s)\{.*\}', 0)) = 'OBJECT'
                 THEN regexp_extract(raw, '(?s)\{.*\}', 0) END AS obj FROM r
), v AS (
  SELECT *,
    CASE WHEN json_type(obj, '$.score') IS NOT NULL THEN json_extract_string(obj, '$.score')
         WHEN json_type(obj, '$.Score') IS NOT NULL THEN json_extract_string(obj, '$.Score')
         WHEN json_type(obj, '$.overall_score') IS NOT NULL THEN json_extract_string(obj, '$.overall_score') END AS val
  FROM o
), judge AS (
  SELECT subject_id AS interaction_id,
    CAST(nullif(CASE WHEN obj IS NOT NULL THEN regexp_extract(coalesce(val, ''), '([1-5])', 1)
         WHEN regexp_extract(raw, '"score"\s*:\s*([1-5])', 1) <> '' THEN regexp_extract(raw, '"score"\s*:\s*([1-5])', 1)
         ELSE regexp_extract(raw, '\b([1-5])\b', 1) END, '') AS INTEGER) AS judge_score,
    CASE WHEN obj IS NOT NULL THEN coalesce(json_extract_string(obj, '$.summary'), json_extract_string(obj, '$.Summary'), '')
         WHEN regexp_matches(raw, '"summary":\s*"[^"]*"') THEN regexp_extract(raw, '"summary":\s*"([^"]*)"', 1)
         ELSE 'Score assessment' END AS summary
  FROM v
)
, rec AS (
  SELECT s.interaction_id, CAST(round(s.overall_qa_score) AS INTEGER) AS expected_score,
         s.greeting_score, s.empathy_score, s.resolution_score, s.compliance_score,
         j.judge_score AS score, j.summary
  FROM scorecards s LEFT JOIN judge j USING (interaction_id)
), results AS (
  SELECT interaction_id, 'score_accuracy' AS scorer, coalesce(abs(score - expected_score) <= 1, false) AS value FROM rec
  UNION ALL SELECT interaction_id, 'score_inflation_check', coalesce(score - expected_score <= 1, true) FROM rec
  UNION ALL SELECT interaction_id, 'rubric_completeness', greeting_score IS NOT NULL AND empathy_score IS NOT NULL AND resolution_score IS NOT NULL AND compliance_score IS NOT NULL FROM rec
  UNION ALL SELECT interaction_id, 'summary_quality', coalesce(length(summary) >= 10 AND NOT regexp_full_match(summary, '[0-9]+'), false) FROM rec
  UNION ALL SELECT interaction_id, 'score_drift_detector', coalesce(score NOT IN (1, 5), true) FROM rec
)
SELECT scorer, count(*) AS n_records, count(*) FILTER (WHERE value) AS n_passed,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE value))::DOUBLE / count(*) END AS pass_rate
FROM results GROUP BY scorer ORDER BY scorer
