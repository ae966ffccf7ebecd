-- Five audio criterion scores of each rubric assessment reply, looked up by category then sentence.
WITH r AS (
  SELECT reply_id, subject_id, regexp_extract(reply, '(?s)\{.*\}', 0) AS span
  FROM model_replies WHERE task = 'rubric_assessment' AND reply IS NOT NULL
), o AS (
  SELECT reply_id, subject_id,
         CASE WHEN span <> '' AND json_valid(span) AND json_type(span) = 'OBJECT' THEN json_extract(span, '$.criterion_scores') END AS cs
  FROM r
), k AS (
  SELECT rubric_id, min(category) AS category, min(criterion) AS criterion
  FROM rubric_criteria WHERE rubric_set = 'audio' AND rubric_id BETWEEN 1 AND 5 GROUP BY rubric_id
), long AS (
  SELECT o.reply_id, k.rubric_id,
    CASE WHEN json_type(o.cs, '$."' || k.category || '"') IS NOT NULL AND json_type(o.cs, '$."' || k.category || '"') <> 'NULL'
         THEN CASE WHEN json_type(o.cs, '$."' || k.category || '"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(o.cs, '$."' || k.category || '"') AS INTEGER) END
         ELSE CASE WHEN json_type(o.cs, '$."' || k.criterion || '"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(o.cs, '$."' || k.criterion || '"') AS INTEGER) END
    END AS v
  FROM o CROSS JOIN k
)
SELECT o.reply_id, o.subject_id AS file_path,
  coalesce((SELECT v FROM long l WHERE l.reply_id = o.reply_id AND l.rubric_id = 1), 0) AS greeting_score,
  coalesce((SELECT v FROM long l WHERE l.reply_id = o.reply_id AND l.rubric_id = 2), 0) AS empathy_score,
  coalesce((SELECT v FROM long l WHERE l.reply_id = o.reply_id AND l.rubric_id = 3), 0) AS accuracy_score,
  coalesce((SELECT v FROM long l WHERE l.reply_id = o.reply_id AND l.rubric_id = 4), 0) AS escalation_score,
  coalesce((SELECT v FROM long l WHERE l.reply_id = o.reply_id AND l.rubric_id = 5), 0) AS compliance_score
FROM o
