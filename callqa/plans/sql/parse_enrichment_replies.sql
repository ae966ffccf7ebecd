-- Typed audio enrichment fields of every enrichment reply, with the pipeline's defaults.
WITH r AS (
  SELECT reply_id, subject_id, task, reply, regexp_extract(reply, '(?s)\{.*\}', 0) AS span
  FROM model_replies
  WHERE task IN ('sentiment_detail', 'topics', 'audio_category', 'rubric_assessment') AND reply IS NOT NULL
), o AS (
  SELECT *, CASE WHEN span <> '' AND json_valid(span) AND json_type(span) = 'OBJECT' THEN span END AS obj FROM r
)
SELECT reply_id, subject_id AS file_path, task,
  CASE WHEN task = 'sentiment_detail' THEN
    coalesce(CASE WHEN json_type(obj, '$.sentiment') <> 'NULL' THEN json_extract_string(obj, '$.sentiment') END, 'Unknown') END AS sentiment,
  CASE WHEN task = 'sentiment_detail' THEN
    coalesce(CASE WHEN json_type(obj, '$.confidence') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(obj, '$.confidence') AS DOUBLE) END, 0.0) END AS sentiment_confidence,
  CASE WHEN task = 'topics' THEN
    coalesce(CASE WHEN json_type(obj, '$.topics') = 'ARRAY' THEN json_extract(obj, '$.topics')::VARCHAR END, '[]') END AS topics,
  CASE WHEN task = 'topics' THEN
    coalesce(CASE WHEN json_type(obj, '$.intent') <> 'NULL' THEN json_extract_string(obj, '$.intent') END, 'Unknown') END AS intent,
  CASE WHEN task = 'audio_category' THEN
    CASE lower(regexp_replace(reply, '^\s+|\s+$', '', 'g'))
      WHEN 'sales' THEN 'Sales' WHEN 'support' THEN 'Support' WHEN 'billing' THEN 'Billing'
      WHEN 'technical' THEN 'Technical' WHEN 'complaints' THEN 'Complaints' WHEN 'retention' THEN 'Retention'
      WHEN 'account management' THEN 'Account Management' ELSE 'Other' END END AS call_category,
  CASE WHEN task = 'rubric_assessment' THEN
    coalesce(CASE WHEN json_type(obj, '$.overall_score') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(obj, '$.overall_score') AS DOUBLE) END, 0.0) END AS overall_qa_score,
  CASE WHEN task = 'rubric_assessment' THEN
    coalesce(CASE WHEN json_type(obj, '$.compliance_flags') = 'ARRAY' THEN json_extract(obj, '$.compliance_flags')::VARCHAR END, '[]') END AS compliance_flags,
  CASE WHEN task = 'rubric_assessment' THEN
    coalesce(CASE WHEN json_type(obj, '$.coaching_notes') = 'VARCHAR' THEN json_extract_string(obj, '$.coaching_notes') END, '') END AS coaching_notes,
  CASE WHEN task = 'rubric_assessment' THEN
    coalesce(CASE WHEN json_type(obj, '$.requires_human_review') = 'BOOLEAN' THEN TRY_CAST(json_extract_string(obj, '$.requires_human_review') AS BOOLEAN) END, false) END AS requires_human_review
FROM o
