-- Lowest inbound empathy means by agent and queue, groups of at least 5 calls.
SELECT agent_name, queue, calls, avg_metric FROM (
  SELECT agent_name, queue, count(*) AS calls,
         CASE WHEN count(empathy_score) > 0 THEN ((200 * sum(empathy_score)::HUGEINT + count(empathy_score)) // (2 * count(empathy_score))) / 100.0 END AS avg_metric,
         sum(empathy_score)::DOUBLE / count(empathy_score) AS m
  FROM scorecards
  WHERE direction = 'inbound'
  GROUP BY agent_name, queue
  HAVING count(*) >= 5 AND count(empathy_score) > 0
) g
ORDER BY m ASC, agent_name ASC NULLS LAST, queue ASC NULLS LAST
LIMIT 10
