-- Count and mean score per category and sentiment.
SELECT call_category, sentiment, count(*) AS call_count,
       CASE WHEN count(overall_qa_score) > 0 THEN
         ((200 * sum(round(overall_qa_score * 1000000)::HUGEINT) + count(overall_qa_score) * 1000000)
           // (2 * count(overall_qa_score) * 1000000)) / 100.0 END AS avg_qa_score
FROM enriched_calls
GROUP BY call_category, sentiment
ORDER BY call_category ASC NULLS LAST, sentiment ASC NULLS LAST
