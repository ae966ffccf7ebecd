-- Agreement of approved human overall scores with rounded model scores.
WITH ok AS (
  SELECT review_id, interaction_id, reviewed_at,
         CAST(regexp_replace(score, '^\s+|\s+$', '', 'g') AS INTEGER) AS score
  FROM reviewer_scores
  WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'approved'
    AND regexp_full_match(regexp_replace(score, '^\s+|\s+$', '', 'g'), '[1-5]')
    AND criterion = 'overall'
), h AS (
  SELECT interaction_id, score AS human FROM (
    SELECT *, row_number() OVER (PARTITION BY interaction_id ORDER BY reviewed_at DESC, review_id DESC) AS rn FROM ok) x
  WHERE rn = 1
), p AS (
  SELECT CAST(round(s.overall_qa_score) AS BIGINT) AS m, h.human AS h
  FROM scorecards s JOIN h USING (interaction_id)
  WHERE s.overall_qa_score IS NOT NULL
)
SELECT count(*) AS n_pairs,
       CASE WHEN count(*) > 0 THEN ((200 * sum(abs(m - h))::HUGEINT + count(*)) // (2 * count(*))) / 100.0 END AS mean_absolute_error,
       CASE WHEN count(*) > 0 THEN ((2000 * (count(*) FILTER (WHERE abs(m - h) <= 1))::HUGEINT + count(*)) // (2 * count(*))) / 10.0 END AS pct_within_1_point,
       CASE WHEN count(*) > 0 THEN ((2000 * (count(*) FILTER (WHERE m = h))::HUGEINT + count(*)) // (2 * count(*))) / 10.0 END AS pct_exact_match,
       CASE WHEN count(*) > 0 THEN ((200 * sum(m)::HUGEINT + count(*)) // (2 * count(*))) / 100.0 END AS avg_model_score,
       CASE WHEN count(*) > 0 THEN ((200 * sum(h)::HUGEINT + count(*)) // (2 * count(*))) / 100.0 END AS avg_human_score
FROM p
