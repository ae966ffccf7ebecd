-- One-row summary of the enriched audio calls.
SELECT count(*) AS total_rows,
       CASE WHEN count(overall_qa_score) > 0 THEN
         ((200 * sum(round(overall_qa_score * 1000000)::HUGEINT) + count(overall_qa_score) * 1000000)
           // (2 * count(overall_qa_score) * 1000000)) / 100.0 END AS avg_qa_score,
       count(*) FILTER (WHERE sentiment = 'Positive') AS positive_calls,
       count(*) FILTER (WHERE requires_human_review) AS flagged_for_review,
       count(DISTINCT call_category) AS unique_categories
FROM enriched_calls
