-- Per-agent summary of the overall score in each call's latest scorecard reply.
WITH lr AS (
  SELECT subject_id, reply FROM (
    SELECT subject_id, reply, row_number() OVER (PARTITION BY subject_id ORDER BY requested_at DESC, reply_id DESC) AS rn
    FROM model_replies WHERE task = 'scorecard' AND reply IS NOT NULL) x WHERE rn = 1
), o AS (
  SELECT subject_id, CASE WHEN regexp_extract(reply, '(?s)\{.*\}', 0) <> '' AND json_valid(regexp_extract(reply, '(?s)\{.*\}', 0))
                           AND json_type(regexp_extract(reply, '(?s)\{.*\}', 0)) = 'OBJECT'
                          THEN regexp_extract(reply, '(?s)\{.*\}', 0) END AS obj
  FROM lr
), s AS (
  SELECT subject_id AS interaction_id,
         CASE WHEN json_type(obj, '$.overall_score') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(obj, '$.overall_score') AS DOUBLE) END AS score
  FROM o
), meta AS (
  SELECT Conversation_ID AS interaction_id, Users AS agent_name FROM (
    SELECT *, row_number() OVER (PARTITION BY Conversation_ID
             ORDER BY Users NULLS FIRST, Queue NULLS FIRST, Skills NULLS FIRST, Languages NULLS FIRST,
                      Wrap_up NULLS FIRST, Division NULLS FIRST, Duration NULLS FIRST) AS rn
    FROM interactions WHERE Conversation_ID IS NOT NULL) i WHERE rn = 1
)
SELECT agent_name, count(*) AS calls,
       ((200 * sum(round(score * 1000000)::HUGEINT) + count(*) * 1000000) // (2 * count(*) * 1000000)) / 100.0 AS avg_score,
       min(score) AS min_score, max(score) AS max_score
FROM s JOIN meta USING (interaction_id)
WHERE score IS NOT NULL
GROUP BY agent_name
ORDER BY avg_score DESC NULLS LAST, agent_name ASC NULLS LAST
