-- Standard speaker requests resolved to the smallest matching WAV path.
WITH req AS (
  SELECT 'speaker ' || CAST(i AS VARCHAR) AS request FROM range(100) t(i)
  UNION ALL SELECT 'Speaker_0005' UNION ALL SELECT 'file 7 please' UNION ALL SELECT 'hello'
), rn AS (
  SELECT request,
         CASE WHEN regexp_extract(lower(request), 'speaker[_\s]*([0-9]+)', 1) <> '' THEN regexp_extract(lower(request), 'speaker[_\s]*([0-9]+)', 1)
              ELSE regexp_extract(lower(request), '\b([0-9]+)\b', 1) END AS d
  FROM req
), rq AS (
  SELECT request, CASE WHEN d = '' THEN NULL WHEN ltrim(d, '0') = '' THEN '0' ELSE ltrim(d, '0') END AS num FROM rn
), files AS (
  SELECT path, length, regexp_extract(path, '([^/]*)$', 1) AS filename,
         unnest(list_distinct(regexp_extract_all(lower(regexp_extract(path, '([^/]*)$', 1)), 'speaker[_\s]*0*([0-9]+)[_.]', 1))) AS num
  FROM recordings WHERE lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.wav'
), best AS (
  SELECT num, arg_min(path, path) AS path, arg_min(filename, path) AS filename, arg_min(length, path) AS length
  FROM files GROUP BY num
)
SELECT rq.request, rq.num AS speaker_id,
       CASE WHEN rq.num IS NULL THEN 'error' WHEN b.path IS NULL THEN 'not_found' ELSE 'found' END AS status,
       b.path AS file_path, b.filename, b.length AS file_size_bytes
FROM rq LEFT JOIN best b ON b.num = rq.num
