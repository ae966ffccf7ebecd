-- Normal path, file name, speaker number and agent id of each listed file.
WITH r AS (
  SELECT path, regexp_replace(path, '^(dbfs:|file:)', '') AS normal_path,
         regexp_extract(path, '([^/]*)$', 1) AS filename
  FROM recordings
), n AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(lower(filename), 'speaker[_\s]*([0-9]+)', 1), '') AS BIGINT) AS speaker_number FROM r
)
SELECT path, normal_path, filename, speaker_number,
       CASE WHEN speaker_number IS NULL THEN 'unknown'
            WHEN length(CAST(speaker_number AS VARCHAR)) < 3 THEN 'agent_' || lpad(CAST(speaker_number AS VARCHAR), 3, '0')
            ELSE 'agent_' || CAST(speaker_number AS VARCHAR) END AS agent_id
FROM n
