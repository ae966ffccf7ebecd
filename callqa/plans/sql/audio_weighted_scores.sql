-- Weighted audio rubric score over criteria scored 1-5, its integer form and the review flag.
WITH w AS (
  SELECT category, CAST(round(min(weight) * 10000) AS BIGINT) AS w FROM rubric_criteria WHERE rubric_set = 'audio' GROUP BY category
), e AS (
  SELECT *, row_number() OVER () AS rid FROM enriched_calls
), long AS (
  SELECT e.rid, c.category, c.score FROM e,
  LATERAL (VALUES ('greeting', e.greeting_score), ('empathy', e.empathy_score), ('accuracy', e.accuracy_score),
                  ('escalation', e.escalation_score), ('compliance', e.compliance_score)) c(category, score)
), agg AS (
  SELECT rid, sum(CASE WHEN score BETWEEN 1 AND 5 THEN score * w.w ELSE 0 END)::HUGEINT AS num,
              sum(CASE WHEN score BETWEEN 1 AND 5 THEN w.w ELSE 0 END)::HUGEINT AS den
  FROM long JOIN w USING (category) GROUP BY rid
), v AS (
  SELECT e.file_path,
         CASE WHEN den > 0 THEN ((200 * num + den) // (2 * den)) / 100.0 END AS weighted_score,
         CASE WHEN den > 0 THEN CAST((2 * num + den) // (2 * den) AS INTEGER) END AS qa_score,
         coalesce(CASE WHEN json_valid(e.compliance_flags) AND json_type(e.compliance_flags) = 'ARRAY'
                       THEN json_array_length(e.compliance_flags) > 0 END, false) AS has_violation
  FROM e LEFT JOIN agg USING (rid)
)
SELECT file_path, weighted_score, qa_score, has_violation,
       coalesce(qa_score <= 2, false) OR has_violation AS flagged
FROM v
