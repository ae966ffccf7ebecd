-- Size profile of the stitched conversations (calls present in both exports).
WITH calls AS (
  SELECT u.interaction_id, count(*) AS num_utterances
  FROM utterances u GROUP BY u.interaction_id
), meta AS (
  SELECT Conversation_ID AS interaction_id, min(Duration) AS d, count(*) AS k
  FROM interactions WHERE Conversation_ID IS NOT NULL GROUP BY Conversation_ID
), s AS (
  SELECT c.num_utterances,
         (SELECT Duration FROM interactions i WHERE i.Conversation_ID = c.interaction_id
          ORDER BY Users NULLS FIRST, Queue NULLS FIRST, Skills NULLS FIRST, Languages NULLS FIRST,
                   Wrap_up NULLS FIRST, Division NULLS FIRST, Duration NULLS FIRST LIMIT 1) AS call_duration_seconds
  FROM calls c JOIN meta m USING (interaction_id)
)
SELECT count(*) AS total_conversations,
       sum(num_utterances)::BIGINT AS total_utterances,
       min(num_utterances) AS shortest_call_lines,
       max(num_utterances) AS longest_call_lines,
       CASE WHEN count(*) > 0 THEN ((20 * sum(num_utterances)::HUGEINT + count(*)) // (2 * count(*))) / 10.0 END AS avg_lines_per_call,
       CASE WHEN count(call_duration_seconds) > 0 THEN ((2 * sum(call_duration_seconds)::HUGEINT + count(call_duration_seconds)) // (2 * count(call_duration_seconds))) / 1.0 END AS avg_duration_sec,
       count(*) FILTER (WHERE num_utterances <= 5) AS short_calls,
       count(*) FILTER (WHERE num_utterances >= 12) AS extended_calls
FROM s
