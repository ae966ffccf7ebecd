-- Weighted text rubric score over present criteria and the below-3.0 flag.
WITH w AS (
  SELECT category, CAST(round(min(weight) * 10000) AS BIGINT) AS w FROM rubric_criteria WHERE rubric_set = 'text' GROUP BY category
), long AS (
  SELECT s.interaction_id, s.rowid AS rid, c.category, c.score
  FROM (SELECT *, row_number() OVER () AS rowid FROM scorecards) s,
  LATERAL (VALUES ('greeting', s.greeting_score), ('identity_verification', s.identity_verification_score),
                  ('empathy', s.empathy_score), ('commitment', s.commitment_score), ('branding', s.branding_score),
                  ('compliance', s.compliance_score), ('resolution', s.resolution_score),
                  ('further_assistance', s.further_assistance_score), ('closing', s.closing_score),
                  ('customer_service', s.customer_service_score)) c(category, score)
), agg AS (
  SELECT rid, sum(CASE WHEN score IS NOT NULL THEN score * w.w ELSE 0 END)::HUGEINT AS num,
              sum(CASE WHEN score IS NOT NULL THEN w.w ELSE 0 END)::HUGEINT AS den
  FROM long JOIN w USING (category) GROUP BY rid
)
SELECT s.interaction_id,
       CASE WHEN den > 0 THEN ((200 * num + den) // (2 * den)) / 100.0 END AS weighted_score,
       CASE WHEN den > 0 THEN num < 3 * den ELSE false END AS flagged,
       s.overall_qa_score AS model_score, s.requires_human_review AS model_flag
FROM (SELECT *, row_number() OVER () AS rowid FROM scorecards) s
LEFT JOIN agg ON agg.rid = s.rowid
