-- Label, score and transcript checks of the gold table.
WITH c AS (
  SELECT
    count(*) FILTER (WHERE sentiment IS NULL) AS null_sentiment,
    count(*) FILTER (WHERE call_category IS NULL) AS null_category,
    count(*) FILTER (WHERE overall_qa_score IS NULL OR overall_qa_score = 0) AS null_or_zero_score,
    count(*) FILTER (WHERE sentiment IS NOT NULL AND sentiment NOT IN ('Positive', 'Negative', 'Neutral', 'Mixed', 'Unknown')) AS invalid_sentiment,
    count(*) FILTER (WHERE call_category IS NOT NULL AND call_category NOT IN ('Sales', 'Support', 'Billing', 'Technical', 'Complaints', 'Retention', 'Account Management', 'Other')) AS invalid_category,
    count(*) FILTER (WHERE overall_qa_score > 0 AND (overall_qa_score < 1 OR overall_qa_score > 5)) AS score_out_of_range,
    count(*) FILTER (WHERE transcription IS NULL OR length(regexp_replace(transcription, '^\s+|\s+$', '', 'g')) < 10) AS short_transcript,
    CASE WHEN count(call_category) = 0 THEN 1 ELSE 0 END AS categories_present
  FROM enriched_calls
), u AS (
  UNPIVOT c ON null_sentiment, null_category, null_or_zero_score, invalid_sentiment, invalid_category,
               score_out_of_range, short_transcript, categories_present
  INTO NAME "check" VALUE failing_rows
)
SELECT "check", CAST(failing_rows AS BIGINT) AS failing_rows,
       CASE WHEN failing_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM u
