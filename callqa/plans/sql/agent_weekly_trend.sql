-- Weekly calls and exact mean score per agent, with the change from the previous scored week.
WITH w AS (
  SELECT agent_name, CAST(date_trunc('week', CAST(timezone('UTC', evaluated_at) AS DATE)) AS DATE) AS week_start,
         count(*) AS calls,
         CASE WHEN count(overall_qa_score) > 0 THEN
           ((200 * sum(round(overall_qa_score * 1000000)::HUGEINT) + count(overall_qa_score) * 1000000)
             // (2 * count(overall_qa_score) * 1000000)) / 100.0 END AS avg_score
  FROM scorecards GROUP BY 1, 2
)
SELECT agent_name, week_start, calls, avg_score,
       round(avg_score - last_value(avg_score IGNORE NULLS) OVER (
         PARTITION BY agent_name ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 2) AS change
FROM w
ORDER BY agent_name ASC NULLS LAST, week_start ASC NULLS LAST
