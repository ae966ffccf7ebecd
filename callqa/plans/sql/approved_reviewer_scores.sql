-- Approved reviews with a single-digit 1-5 score.
SELECT review_id, interaction_id, lower(regexp_replace(reviewer, '^\s+|\s+$', '', 'g')) AS reviewer,
       criterion, CAST(regexp_replace(score, '^\s+|\s+$', '', 'g') AS INTEGER) AS score, reviewed_at
FROM reviewer_scores
WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'approved'
  AND regexp_full_match(regexp_replace(score, '^\s+|\s+$', '', 'g'), '[1-5]')
