-- The 15 longest ingested recordings.
SELECT call_id, filename, file_path, agent_id, call_duration_seconds
FROM bronze_calls
WHERE call_duration_seconds IS NOT NULL
ORDER BY call_duration_seconds DESC, file_path ASC, call_id ASC
LIMIT 15
