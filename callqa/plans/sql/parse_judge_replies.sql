-- Judge score 1-5 and summary from free-form judge replies.
WITH r AS (
  SELECT reply_id, subject_id, regexp_replace(reply, '^\s+|\s+$', '', 'g') AS raw
  FROM model_replies WHERE task = 'judge' AND reply IS NOT NULL
), j AS (
  SELECT *, regexp_extract(raw, '(?s)\{.*\}', 0) AS span FROM r
), o AS (
  SELECT *, CASE WHEN span <> '' AND json_valid(span) AND json_type(span) = 'OBJECT' THEN span END AS obj FROM j
), v AS (
  SELECT *,
    CASE WHEN json_type(obj, '$.score') IS NOT NULL THEN json_extract_string(obj, '$.score')
         WHEN json_type(obj, '$.Score') IS NOT NULL THEN json_extract_string(obj, '$.Score')
         WHEN json_type(obj, '$.overall_score') IS NOT NULL THEN json_extract_string(obj, '$.overall_score') END AS val
  FROM o
)
SELECT reply_id, subject_id AS interaction_id,
  CAST(nullif(CASE WHEN obj IS NOT NULL THEN regexp_extract(coalesce(val, ''), '([1-5])', 1)
       WHEN regexp_extract(raw, '"score"\s*:\s*([1-5])', 1) <> '' THEN regexp_extract(raw, '"score"\s*:\s*([1-5])', 1)
       ELSE regexp_extract(raw, '\b([1-5])\b', 1) END, '') AS INTEGER) AS judge_score,
  CASE WHEN obj IS NOT NULL THEN coalesce(json_extract_string(obj, '$.summary'), json_extract_string(obj, '$.Summary'), '')
       WHEN regexp_matches(raw, '"summary":\s*"[^"]*"') THEN regexp_extract(raw, '"summary":\s*"([^"]*)"', 1)
       ELSE 'Score assessment' END AS summary
FROM v
