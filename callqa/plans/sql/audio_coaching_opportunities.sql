-- Audio agent x criterion pairs whose exact mean (zeros included) is below 3.5.
WITH long AS (
  SELECT agent_id, 'Greeting & ID' AS criterion, greeting_score AS score FROM enriched_calls
  UNION ALL SELECT agent_id, 'Empathy', empathy_score FROM enriched_calls
  UNION ALL SELECT agent_id, 'Accuracy', accuracy_score FROM enriched_calls
  UNION ALL SELECT agent_id, 'Escalation', escalation_score FROM enriched_calls
  UNION ALL SELECT agent_id, 'Compliance', compliance_score FROM enriched_calls
), m AS (
  SELECT agent_id, criterion, sum(score)::HUGEINT AS s, count(score) AS n
  FROM long GROUP BY agent_id, criterion HAVING count(score) > 0
)
SELECT agent_id, criterion,
       ((200 * s + n) // (2 * n)) / 100.0 AS avg_criterion_score,
       CASE WHEN s < 2 * n THEN 'URGENT - Immediate coaching required'
            WHEN s < 3 * n THEN 'WARNING - Coaching recommended'
            ELSE 'MONITOR - Room for improvement' END AS coaching_priority
FROM m
WHERE 2 * s < 7 * n
ORDER BY s::DOUBLE / n ASC, agent_id ASC NULLS LAST, criterion ASC
