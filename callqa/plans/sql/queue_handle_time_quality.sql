-- Per queue of the scored calls: mean handle time and mean overall score.
WITH meta AS (
  SELECT Conversation_ID AS interaction_id, min(Total_Handle) AS handle
  FROM interactions WHERE Conversation_ID IS NOT NULL GROUP BY Conversation_ID
), j AS (
  SELECT s.queue, s.overall_qa_score, m.handle FROM scorecards s JOIN meta m USING (interaction_id)
)
SELECT queue, count(*) AS calls,
       CASE WHEN count(handle) > 0 THEN ((2 * sum(handle)::HUGEINT + count(handle)) // (2 * count(handle))) / 1.0 END AS avg_handle_seconds,
       CASE WHEN count(overall_qa_score) > 0 THEN
         ((200 * sum(round(overall_qa_score * 1000000)::HUGEINT) + count(overall_qa_score) * 1000000)
           // (2 * count(overall_qa_score) * 1000000)) / 100.0 END AS avg_score
FROM j GROUP BY queue
ORDER BY queue ASC NULLS LAST
