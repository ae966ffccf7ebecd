-- Isotonic regression written out: the fit at a score is the largest, over all ranges that
-- start at or below it, of the smallest mean of the ranges that end at or above it.
WITH ok AS (
  SELECT interaction_id, CAST(regexp_replace(score, '^\s+|\s+$', '', 'g') AS INTEGER) AS human_score,
         row_number() OVER (PARTITION BY interaction_id ORDER BY reviewed_at DESC, review_id DESC) AS rn
  FROM reviewer_scores
  WHERE criterion = 'overall' AND lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'approved'
    AND regexp_full_match(regexp_replace(score, '^\s+|\s+$', '', 'g'), '[1-5]')
), calls AS (
  SELECT s.interaction_id, s.overall_qa_score AS model_score, o.human_score
  FROM scorecards s LEFT JOIN ok o ON o.interaction_id = s.interaction_id AND o.rn = 1
), x AS (
  SELECT model_score AS x, sum(human_score)::DOUBLE AS s, count(*) AS n
  FROM calls WHERE model_score IS NOT NULL AND human_score IS NOT NULL GROUP BY model_score
), c AS (
  SELECT x, sum(s) OVER (ORDER BY x) AS cs, sum(n) OVER (ORDER BY x) AS cn, s, n FROM x
), means AS (
  SELECT a.x AS lo, b.x AS hi, (b.cs - a.cs + a.s) / (b.cn - a.cn + a.n) AS m FROM c a JOIN c b ON b.x >= a.x
), lowest AS (
  SELECT x.x, means.lo, min(m) AS m FROM x JOIN means ON means.lo <= x.x AND means.hi >= x.x GROUP BY x.x, means.lo
), fit AS (
  SELECT x, max(m) AS y FROM lowest GROUP BY x
)
SELECT interaction_id, model_score, human_score, CASE
    WHEN a.x IS NULL THEN b.y WHEN b.x IS NULL OR a.x = b.x THEN a.y
    ELSE a.y + (b.y - a.y) * (model_score - a.x) / (b.x - a.x) END AS calibrated_score
FROM calls
LEFT JOIN fit a ON a.x = (SELECT max(x) FROM fit WHERE x <= model_score)
LEFT JOIN fit b ON b.x = (SELECT min(x) FROM fit WHERE x >= model_score)
