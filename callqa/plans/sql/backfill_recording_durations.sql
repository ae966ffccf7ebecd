-- Bronze rows with NULL durations filled from the recording headers.
WITH hx AS (
  SELECT *, hex(head) AS h, octet_length(head) AS hl FROM recordings
), f AS (
  SELECT *, TRY_CAST('0x' || substr(h, 39, 2) || substr(h, 37, 2) || substr(h, 35, 2) || substr(h, 33, 2) AS BIGINT) AS fmt_size
  FROM hx
), dur AS (
  SELECT path, head, length, modificationTime,
    CASE WHEN head IS NOT NULL AND hl >= 44 AND substr(h, 1, 8) = '52494646' AND substr(h, 17, 8) = '57415645'
              AND substr(h, 25, 8) = '666D7420' AND fmt_size >= 16
              AND TRY_CAST('0x' || substr(h, 43, 2) || substr(h, 41, 2) AS BIGINT) = 1
              AND hl >= 20 + fmt_size + 8
              AND substr(h, 2 * (20 + fmt_size) + 1, 8) = '64617461'
              AND TRY_CAST('0x' || substr(h, 55, 2) || substr(h, 53, 2) || substr(h, 51, 2) || substr(h, 49, 2) AS BIGINT) > 0
              AND TRY_CAST('0x' || substr(h, 67, 2) || substr(h, 65, 2) AS BIGINT) > 0
         THEN CAST((TRY_CAST('0x' || substr(h, 2 * (24 + fmt_size) + 7, 2) || substr(h, 2 * (24 + fmt_size) + 5, 2)
                               || substr(h, 2 * (24 + fmt_size) + 3, 2) || substr(h, 2 * (24 + fmt_size) + 1, 2) AS BIGINT)
                    // TRY_CAST('0x' || substr(h, 67, 2) || substr(h, 65, 2) AS BIGINT))
                   // TRY_CAST('0x' || substr(h, 55, 2) || substr(h, 53, 2) || substr(h, 51, 2) || substr(h, 49, 2) AS BIGINT) AS INTEGER)
    END AS duration_seconds
  FROM f
)
, d AS (
  SELECT regexp_replace(path, '^(dbfs:|file:)', '') AS np, max(duration_seconds) AS d FROM dur GROUP BY 1
)
SELECT b.call_id, b.filename, b.file_path, b.agent_id, b.queue_type,
       CAST(coalesce(b.call_duration_seconds, d.d) AS INTEGER) AS call_duration_seconds,
       b.file_size_bytes, b.call_timestamp, b.ingested_at
FROM bronze_calls b LEFT JOIN d ON regexp_replace(b.file_path, '^(dbfs:|file:)', '') = d.np
