-- Layer order and orphan checks over normal paths.
WITH b AS (SELECT DISTINCT regexp_replace(file_path, '^(dbfs:|file:)', '') AS p FROM bronze_calls WHERE file_path IS NOT NULL),
     s AS (SELECT DISTINCT regexp_replace(file_path, '^(dbfs:|file:)', '') AS p FROM speech_transcripts WHERE file_path IS NOT NULL),
     g AS (SELECT DISTINCT regexp_replace(file_path, '^(dbfs:|file:)', '') AS p FROM enriched_calls WHERE file_path IS NOT NULL),
     v AS (
       SELECT 'bronze_ge_silver' AS "check", (SELECT count(*) FROM b) - (SELECT count(*) FROM s) AS value
       UNION ALL SELECT 'silver_ge_gold', (SELECT count(*) FROM s) - (SELECT count(*) FROM g)
       UNION ALL SELECT 'silver_orphans', (SELECT count(*) FROM s WHERE p NOT IN (SELECT p FROM b))
       UNION ALL SELECT 'gold_orphans', (SELECT count(*) FROM g WHERE p NOT IN (SELECT p FROM s)))
SELECT "check", value,
       CASE WHEN "check" LIKE '%orphans' THEN (CASE WHEN value = 0 THEN 'PASS' ELSE 'FAIL' END)
            ELSE (CASE WHEN value >= 0 THEN 'PASS' ELSE 'FAIL' END) END AS status
FROM v
