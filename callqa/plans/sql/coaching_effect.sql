-- Mean score up to the first week at whose end it was below 3.5, and the mean after it.
WITH long AS (
  SELECT agent_name, date_trunc('week', evaluated_at)::DATE AS week, p.criterion, p.score::HUGEINT AS score
  FROM scorecards, (SELECT unnest([
    {'criterion': 'Greeting', 'score': greeting_score},
    {'criterion': 'Identity Verification', 'score': identity_verification_score},
    {'criterion': 'Empathy', 'score': empathy_score},
    {'criterion': 'Compliance', 'score': compliance_score},
    {'criterion': 'Resolution', 'score': resolution_score}]) AS p)
  WHERE p.score IS NOT NULL
), weekly AS (
  SELECT agent_name, criterion, week, sum(score) AS s, count(*)::HUGEINT AS n FROM long GROUP BY ALL
), running AS (
  SELECT agent_name, criterion, week, sum(s) OVER w AS s, sum(n) OVER w AS n,
         sum(s) OVER (PARTITION BY agent_name, criterion) AS ts, sum(n) OVER (PARTITION BY agent_name, criterion) AS tn
  FROM weekly WINDOW w AS (PARTITION BY agent_name, criterion ORDER BY week)
), first AS (
  SELECT *, row_number() OVER (PARTITION BY agent_name, criterion ORDER BY week) AS rn FROM running WHERE 2 * s < 7 * n
), parts AS (
  SELECT agent_name, criterion, week, s, n, ts - s AS s2, tn - n AS n2, (ts - s) * n - s * (tn - n) AS d FROM first WHERE rn = 1
)
SELECT agent_name, criterion, week AS flagged_week, n::BIGINT AS scores_before,
       ((200 * s + n) // (2 * n))::DOUBLE / 100 AS avg_before, n2::BIGINT AS scores_after,
       CASE WHEN n2 > 0 THEN ((200 * s2 + n2) // (2 * n2))::DOUBLE / 100 END AS avg_after,
       CASE WHEN n2 > 0 THEN sign(d) * ((200 * abs(d) + n * n2) // (2 * n * n2))::DOUBLE / 100 END AS change
FROM parts
