-- Customer frustration phrase count per call against the expected score.
WITH s AS (
  SELECT interaction_id, coalesce(CAST(round(overall_qa_score) AS INTEGER), 0) AS expected_score,
    CAST(
      (regexp_matches(t, '\bthis is ridiculous\b'))::INT +
      (regexp_matches(t, '\b(i''ve|i have) been waiting\b'))::INT +
      (regexp_matches(t, '\bspeak to (a |your )?(manager|supervisor)\b'))::INT +
      (regexp_matches(t, '\b(i''m|i am) (so )?frustrated\b'))::INT +
      (regexp_matches(t, '\bthis is unacceptable\b'))::INT +
      (regexp_matches(t, '\bwaste (of )?my time\b'))::INT +
      (regexp_matches(t, '\bcancel my\b'))::INT +
      (regexp_matches(t, '\bfile a complaint\b'))::INT
    AS INTEGER) AS signals
  FROM (SELECT *, lower(coalesce(full_transcript, '')) AS t FROM scorecards) x
)
SELECT interaction_id, signals, expected_score, NOT (signals >= 3 AND expected_score >= 4) AS passed
FROM s
