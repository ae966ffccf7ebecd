-- Empathy phrase count per call and the predicted empathy range.
WITH s AS (
  SELECT interaction_id, empathy_score,
    CAST(
      (regexp_matches(t, '\bi understand\b'))::INT +
      (regexp_matches(t, '\b(i''m|i am) sorry\b'))::INT +
      (regexp_matches(t, '\bthat must be\b'))::INT +
      (regexp_matches(t, '\bi appreciate\b'))::INT +
      (regexp_matches(t, '\bi can see how\b'))::INT +
      (regexp_matches(t, '\bfrustrating\b'))::INT +
      (regexp_matches(t, '\blet me help\b'))::INT +
      (regexp_matches(t, '\bthank you for (your )?patience\b'))::INT +
      (regexp_matches(t, '\bi hear you\b'))::INT +
      (regexp_matches(t, '\b(that''s|that is) (completely )?(understandable|valid)\b'))::INT
    AS INTEGER) AS signals
  FROM (SELECT *, lower(coalesce(full_transcript, '')) AS t FROM scorecards) x
)
SELECT interaction_id, signals,
       CASE WHEN signals >= 3 THEN 4 WHEN signals >= 1 THEN 3 ELSE 1 END AS predicted_low,
       CASE WHEN signals >= 3 THEN 5 WHEN signals >= 1 THEN 4 ELSE 2 END AS predicted_high,
       (coalesce(empathy_score, 0) BETWEEN (CASE WHEN signals >= 3 THEN 4 WHEN signals >= 1 THEN 3 ELSE 1 END)
                                       AND (CASE WHEN signals >= 3 THEN 5 WHEN signals >= 1 THEN 4 ELSE 2 END))
         OR signals > 0 AS passed
FROM s
