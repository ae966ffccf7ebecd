-- Per-queue quality; means 2 dp and shares 1 dp, half-up on exact values.
SELECT queue, total_calls, avg_score, avg_empathy, excellent_calls,
       ((2000 * excellent_calls::HUGEINT + total_calls) // (2 * total_calls)) / 10.0 AS pct_excellent,
       poor_calls, flagged
FROM (
  SELECT queue,
         count(*) AS total_calls,
         CASE WHEN count(overall_qa_score) > 0 THEN
           ((200 * sum(round(overall_qa_score * 1000000)::HUGEINT) + count(overall_qa_score) * 1000000)
             // (2 * count(overall_qa_score) * 1000000)) / 100.0 END AS avg_score,
         CASE WHEN count(empathy_score) > 0 THEN ((200 * sum(empathy_score)::HUGEINT + count(empathy_score)) // (2 * count(empathy_score))) / 100.0 END AS avg_empathy,
         count(*) FILTER (WHERE overall_qa_score >= 4) AS excellent_calls,
         count(*) FILTER (WHERE overall_qa_score < 3) AS poor_calls,
         count(*) FILTER (WHERE requires_human_review) AS flagged
  FROM scorecards GROUP BY queue
) q
ORDER BY avg_score DESC NULLS LAST, queue ASC NULLS LAST
