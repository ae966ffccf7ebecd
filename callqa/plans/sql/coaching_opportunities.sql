-- Agent x criterion pairs whose exact mean is below 3.5; URGENT below 2.5.
WITH long AS (
  SELECT agent_name, 'Greeting' AS criterion, greeting_score AS score FROM scorecards
  UNION ALL SELECT agent_name, 'Identity Verification', identity_verification_score FROM scorecards
  UNION ALL SELECT agent_name, 'Empathy', empathy_score FROM scorecards
  UNION ALL SELECT agent_name, 'Compliance', compliance_score FROM scorecards
  UNION ALL SELECT agent_name, 'Resolution', resolution_score FROM scorecards
), m AS (
  SELECT agent_name, criterion, sum(score)::HUGEINT AS s, count(score) AS n
  FROM long GROUP BY agent_name, criterion HAVING count(score) > 0
)
SELECT agent_name, criterion,
       ((200 * s + n) // (2 * n)) / 100.0 AS avg_criterion_score,
       CASE WHEN 2 * s < 5 * n THEN 'URGENT' ELSE 'COACH' END AS action_needed
FROM m
WHERE 2 * s < 7 * n
ORDER BY s::DOUBLE / n ASC, agent_name ASC NULLS LAST, criterion ASC
