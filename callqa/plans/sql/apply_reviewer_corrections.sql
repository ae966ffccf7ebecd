-- Golden set: model expectations replaced by the latest approved review.
WITH ok AS (
  SELECT review_id, interaction_id, criterion, reviewed_at,
         CAST(regexp_replace(score, '^\s+|\s+$', '', 'g') AS INTEGER) AS score
  FROM reviewer_scores
  WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'approved'
    AND regexp_full_match(regexp_replace(score, '^\s+|\s+$', '', 'g'), '[1-5]')
), latest AS (
  SELECT interaction_id, criterion, score, review_id,
         count(*) OVER (PARTITION BY interaction_id, criterion) AS n_reviews,
         row_number() OVER (PARTITION BY interaction_id, criterion ORDER BY reviewed_at DESC, review_id DESC) AS rn
  FROM ok
), sc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY interaction_id ORDER BY evaluated_at DESC) AS rn FROM scorecards) s WHERE rn = 1
), model AS (
  SELECT interaction_id, 'overall' AS criterion, CAST(round(overall_qa_score) AS INTEGER) AS model_score FROM sc
  UNION ALL SELECT interaction_id, 'greeting', greeting_score FROM sc
  UNION ALL SELECT interaction_id, 'empathy', empathy_score FROM sc
  UNION ALL SELECT interaction_id, 'resolution', resolution_score FROM sc
  UNION ALL SELECT interaction_id, 'compliance', compliance_score FROM sc
)
SELECT m.interaction_id, m.criterion,
       coalesce(l.score, m.model_score) AS expected_score,
       CASE WHEN l.score IS NOT NULL THEN 'human' ELSE 'model' END AS source,
       l.review_id AS review_id,
       coalesce(l.n_reviews, 0) AS n_reviews
FROM model m LEFT JOIN (SELECT * FROM latest WHERE rn = 1) l
  ON l.interaction_id = m.interaction_id AND l.criterion = m.criterion
