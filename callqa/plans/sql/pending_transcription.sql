-- The next 100 ingested recordings without a transcript.
WITH b AS (
  SELECT *, regexp_replace(file_path, '^(dbfs:|file:)', '') AS np FROM bronze_calls
), p AS (
  SELECT * FROM b WHERE np NOT IN (SELECT regexp_replace(file_path, '^(dbfs:|file:)', '') FROM speech_transcripts WHERE file_path IS NOT NULL)
), one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY np ORDER BY ingested_at, call_id) AS rn FROM p) x WHERE rn = 1
)
SELECT call_id, filename, np AS file_path, agent_id FROM one
ORDER BY filename ASC NULLS LAST, file_path ASC
LIMIT 100
