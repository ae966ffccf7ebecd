-- Typed scorecard replies; invalid JSON objects keep their row with NULL fields.
WITH r AS (
  SELECT reply_id, subject_id,
         regexp_extract(reply, '(?s)\{.*\}', 0) AS span
  FROM model_replies
  WHERE task = 'scorecard' AND reply IS NOT NULL
    AND regexp_replace(reply, '^\s+|\s+$', '', 'g') <> ''
), j AS (
  SELECT reply_id, subject_id,
         CASE WHEN span <> '' AND json_valid(span) AND json_type(span) = 'OBJECT' THEN span END AS o
  FROM r
)
SELECT reply_id, subject_id AS interaction_id, o IS NOT NULL AS parse_ok,
  CASE WHEN json_type(o, '$.greeting_score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(o, '$.greeting_score') AS INTEGER)
       WHEN json_type(o, '$.greeting_score') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.greeting_score'), '\s*[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(o, '$.greeting_score')) AS INTEGER) END AS greeting_score,
  CASE WHEN json_type(o, '$.identity_verification_score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(o, '$.identity_verification_score') AS INTEGER)
       WHEN json_type(o, '$.identity_verification_score') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.identity_verification_score'), '\s*[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(o, '$.identity_verification_score')) AS INTEGER) END AS identity_verification_score,
  CASE WHEN json_type(o, '$.empathy_score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(o, '$.empathy_score') AS INTEGER)
       WHEN json_type(o, '$.empathy_score') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.empathy_score'), '\s*[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(o, '$.empathy_score')) AS INTEGER) END AS empathy_score,
  CASE WHEN json_type(o, '$.commitment_score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(o, '$.commitment_score') AS INTEGER)
       WHEN json_type(o, '$.commitment_score') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.commitment_score'), '\s*[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(o, '$.commitment_score')) AS INTEGER) END AS commitment_score,
  CASE WHEN json_type(o, '$.branding_score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(o, '$.branding_score') AS INTEGER)
       WHEN json_type(o, '$.branding_score') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.branding_score'), '\s*[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(o, '$.branding_score')) AS INTEGER) END AS branding_score,
  CASE WHEN json_type(o, '$.compliance_score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(o, '$.compliance_score') AS INTEGER)
       WHEN json_type(o, '$.compliance_score') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.compliance_score'), '\s*[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(o, '$.compliance_score')) AS INTEGER) END AS compliance_score,
  CASE WHEN json_type(o, '$.resolution_score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(o, '$.resolution_score') AS INTEGER)
       WHEN json_type(o, '$.resolution_score') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.resolution_score'), '\s*[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(o, '$.resolution_score')) AS INTEGER) END AS resolution_score,
  CASE WHEN json_type(o, '$.further_assistance_score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(o, '$.further_assistance_score') AS INTEGER)
       WHEN json_type(o, '$.further_assistance_score') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.further_assistance_score'), '\s*[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(o, '$.further_assistance_score')) AS INTEGER) END AS further_assistance_score,
  CASE WHEN json_type(o, '$.closing_score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(o, '$.closing_score') AS INTEGER)
       WHEN json_type(o, '$.closing_score') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.closing_score'), '\s*[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(o, '$.closing_score')) AS INTEGER) END AS closing_score,
  CASE WHEN json_type(o, '$.customer_service_score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(o, '$.customer_service_score') AS INTEGER)
       WHEN json_type(o, '$.customer_service_score') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.customer_service_score'), '\s*[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(o, '$.customer_service_score')) AS INTEGER) END AS customer_service_score,
  CASE WHEN json_type(o, '$.overall_score') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(o, '$.overall_score') AS DOUBLE) END AS overall_score,
  CASE WHEN json_type(o, '$.coaching_notes') = 'VARCHAR' THEN json_extract_string(o, '$.coaching_notes') END AS coaching_notes,
  CASE WHEN json_type(o, '$.requires_human_review') = 'BOOLEAN' THEN TRY_CAST(json_extract_string(o, '$.requires_human_review') AS BOOLEAN) END AS requires_human_review
FROM j
