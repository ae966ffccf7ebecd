-- Per queue: calls followed by another call from the same number within seven days.
WITH d AS (
  SELECT Conversation_ID AS interaction_id, Date, ANI, Queue FROM (
    SELECT *, row_number() OVER (PARTITION BY Conversation_ID
             ORDER BY Date NULLS FIRST, ANI NULLS FIRST, Queue NULLS FIRST) AS rn
    FROM interactions WHERE Conversation_ID IS NOT NULL) x WHERE rn = 1
), c AS (
  SELECT interaction_id, ANI AS ani, Queue AS queue,
         CASE WHEN regexp_full_match(Date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(Date, '%Y-%m-%d %H:%M:%S') END AS t
  FROM d
), v AS (
  SELECT * FROM c WHERE t IS NOT NULL AND ani IS NOT NULL AND ani <> ''
), r AS (
  SELECT v.queue, EXISTS (SELECT 1 FROM v v2 WHERE v2.ani = v.ani AND v2.t > v.t
                                              AND v2.t <= v.t + INTERVAL 7 DAY) AS repeated
  FROM v
)
SELECT queue, count(*) AS calls, count(*) FILTER (WHERE repeated) AS repeat_calls,
       ((2000 * (count(*) FILTER (WHERE repeated))::HUGEINT + count(*)) // (2 * count(*))) / 10.0 AS repeat_rate_pct
FROM r GROUP BY queue
ORDER BY queue ASC NULLS LAST
