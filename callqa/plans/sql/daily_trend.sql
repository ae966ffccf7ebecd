-- Daily audio evaluation volume and quality by UTC date, newest first.
SELECT CAST(timezone('UTC', evaluated_at) AS DATE) AS eval_date,
       count(*) AS calls_evaluated,
       CASE WHEN count(overall_qa_score) > 0 THEN
         ((200 * sum(round(overall_qa_score * 1000000)::HUGEINT) + count(overall_qa_score) * 1000000)
           // (2 * count(overall_qa_score) * 1000000)) / 100.0 END AS avg_score,
       count(*) FILTER (WHERE overall_qa_score >= 4) AS excellent_calls,
       count(*) FILTER (WHERE overall_qa_score < 3) AS poor_calls,
       count(*) FILTER (WHERE requires_human_review) AS flagged_calls
FROM enriched_calls
GROUP BY 1
ORDER BY eval_date DESC NULLS LAST
