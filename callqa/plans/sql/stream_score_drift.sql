-- Drift check of every judge reply: extreme scores (1 or 5) fail.
WITH r AS (
  SELECT reply_id, subject_id, requested_at, regexp_replace(reply, '^\s+|\s+$', '', 'g') AS raw
  FROM model_replies WHERE task = 'judge' AND reply IS NOT NULL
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
), s AS (
  SELECT reply_id, subject_id, requested_at,
    CAST(nullif(CASE WHEN obj IS NOT NULL THEN regexp_extract(coalesce(val, ''), '([1-5])', 1)
         WHEN regexp_extract(raw, '"score"\s*:\s*([1-5])', 1) <> '' THEN regexp_extract(raw, '"score"\s*:\s*([1-5])', 1)
         ELSE regexp_extract(raw, '\b([1-5])\b', 1) END, '') AS INTEGER) AS judge_score
  FROM v
)
SELECT reply_id, subject_id AS interaction_id, judge_score,
       coalesce(judge_score NOT IN (1, 5), true) AS drift_ok, requested_at
FROM s
