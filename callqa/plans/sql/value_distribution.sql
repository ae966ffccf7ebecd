-- Counts per value of queue, sentiment and category, largest first.
SELECT dimension, value, n FROM (
  SELECT 0 AS o, 'queue_type' AS dimension, queue_type AS value, count(*) AS n FROM enriched_calls GROUP BY queue_type
  UNION ALL
  SELECT 1, 'sentiment', sentiment, count(*) FROM enriched_calls GROUP BY sentiment
  UNION ALL
  SELECT 2, 'call_category', call_category, count(*) FROM enriched_calls GROUP BY call_category
) d
ORDER BY o, n DESC, value ASC NULLS LAST
