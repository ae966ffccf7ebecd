-- Files, transcribed rows, pending files and a sample of pending names.
WITH wav AS (
  SELECT DISTINCT regexp_replace(path, '^(dbfs:|file:)', '') AS np FROM recordings
  WHERE lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.wav'
), pend AS (
  SELECT np FROM wav WHERE np NOT IN (SELECT regexp_replace(file_path, '^(dbfs:|file:)', '') FROM speech_transcripts WHERE file_path IS NOT NULL)
)
SELECT (SELECT count(*) FROM wav) AS total_files,
       (SELECT count(*) FROM speech_transcripts) AS transcribed,
       (SELECT count(*) FROM pend) AS pending,
       coalesce((SELECT list(regexp_extract(np, '([^/]*)$', 1) ORDER BY np) FROM (SELECT np FROM pend ORDER BY np LIMIT 5) s), []) AS pending_sample,
       CASE WHEN (SELECT count(*) FROM pend) = 0 THEN 'complete' ELSE 'pending' END AS status
