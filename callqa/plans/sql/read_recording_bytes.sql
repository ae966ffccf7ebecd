-- Bytes of the listed WAV rows whose file is not yet ingested.
SELECT path, head AS content, to_base64(head) AS content_base64
FROM recordings
WHERE lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.wav'
  AND regexp_replace(path, '^(dbfs:|file:)', '') NOT IN (
    SELECT regexp_replace(file_path, '^(dbfs:|file:)', '') FROM bronze_calls WHERE file_path IS NOT NULL)
