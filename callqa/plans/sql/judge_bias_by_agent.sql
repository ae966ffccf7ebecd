-- Per agent: judged calls, mean pipeline and judge scores and their exact gap.
WITH lr AS (
  SELECT subject_id, reply FROM (
    SELECT subject_id, reply, row_number() OVER (PARTITION BY subject_id ORDER BY requested_at DESC, reply_id DESC) AS rn
    FROM model_replies WHERE task = 'judge' AND reply IS NOT NULL) x
  WHERE rn = 1
), r AS (
  SELECT subject_id, regexp_replace(reply, '^\s+|\s+$', '', 'g') AS raw FROM lr
), o AS (
  SELECT *, CASE WHEN regexp_extract(raw, '(?s)\{.*\}', 0) <> '' AND json_valid(regexp_extract(raw, '(?s)\{.*\}', 0))
                  AND json_type(regexp_extract(raw, '(?s)\{.*\}', 0)) = 'OBJECT'
                 THEN regexp_extract(raw, '(?s)\{.*\}', 0) END AS obj FROM r
), v AS (
  SELECT *,
    CASE WHEN json_type(obj, '$.score') IS NOT NULL THEN json_extract_string(obj, '$.score')
         WHEN json_type(obj, '$.Score') IS NOT NULL THEN json_extract_string(obj, '$.Score')
         WHEN json_type(obj, '$.overall_score') IS NOT NULL THEN json_extract_string(obj, '$.overall_score') END AS val
  FROM o
), judge AS (
  SELECT subject_id AS interaction_id,
    CAST(nullif(CASE WHEN obj IS NOT NULL THEN regexp_extract(coalesce(val, ''), '([1-5])', 1)
         WHEN regexp_extract(raw, '"score"\s*:\s*([1-5])', 1) <> '' THEN regexp_extract(raw, '"score"\s*:\s*([1-5])', 1)
         ELSE regexp_extract(raw, '\b([1-5])\b', 1) END, '') AS INTEGER) AS judge_score,
    CASE WHEN obj IS NOT NULL THEN coalesce(json_extract_string(obj, '$.summary'), json_extract_string(obj, '$.Summary'), '')
         WHEN regexp_matches(raw, '"summary":\s*"[^"]*"') THEN regexp_extract(raw, '"summary":\s*"([^"]*)"', 1)
         ELSE 'Score assessment' END AS summary
  FROM v
)

, judged AS (
  SELECT s.agent_name, CAST(round(s.overall_qa_score) AS BIGINT) AS p, CAST(j.judge_score AS BIGINT) AS j
  FROM (SELECT DISTINCT ON (interaction_id) interaction_id, agent_name, overall_qa_score FROM scorecards) s
  JOIN judge j USING (interaction_id)
  WHERE s.overall_qa_score IS NOT NULL AND j.judge_score IS NOT NULL
), a AS (
  SELECT agent_name, count(*) AS n, sum(p)::HUGEINT AS sp, sum(j)::HUGEINT AS sj FROM judged GROUP BY agent_name
)
SELECT agent_name, n AS judged_calls,
       ((200 * sp + n) // (2 * n)) / 100.0 AS avg_pipeline_score,
       ((200 * sj + n) // (2 * n)) / 100.0 AS avg_judge_score,
       CASE WHEN sp >= sj THEN ((200 * (sp - sj) + n) // (2 * n)) / 100.0
            ELSE -(((200 * (sj - sp) + n) // (2 * n)) / 100.0) END AS score_gap
FROM a
ORDER BY (sp - sj)::DOUBLE / n DESC, agent_name ASC NULLS LAST
