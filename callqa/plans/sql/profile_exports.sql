-- Profile of the two raw exports.
SELECT 'utterances' AS table_name, count(*) AS n_rows, 15 AS n_columns,
       count(*) FILTER (WHERE interaction_id IS NULL) AS null_keys,
       CAST(NULL AS BIGINT) AS distinct_queues,
       count(DISTINCT internal_participants) AS distinct_agents,
       CASE WHEN count(DISTINCT interaction_id) > 0 THEN
         ((200 * count(*)::HUGEINT + count(DISTINCT interaction_id)) // (2 * count(DISTINCT interaction_id))) / 100.0 END AS avg_lines_per_call
FROM utterances
UNION ALL
SELECT 'interactions', count(*), (SELECT count(*) FROM (DESCRIBE interactions)),
       count(*) FILTER (WHERE Conversation_ID IS NULL),
       count(DISTINCT Queue),
       count(DISTINCT CASE WHEN Users <> '' THEN Users END),
       CAST(NULL AS DOUBLE)
FROM interactions
