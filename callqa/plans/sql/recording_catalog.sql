-- Distinct WAV files of the listing by normal path.
SELECT np AS file_path, regexp_extract(np, '([^/]*)$', 1) AS filename, length AS file_size_bytes,
       modificationTime AS modified_time
FROM (
  SELECT *, row_number() OVER (PARTITION BY np ORDER BY path, length, modificationTime) AS rn
  FROM (SELECT *, regexp_replace(path, '^(dbfs:|file:)', '') AS np FROM recordings
        WHERE lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.wav') w
) x WHERE rn = 1
