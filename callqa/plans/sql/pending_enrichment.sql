-- The next 100 usable transcripts not yet enriched.
WITH u AS (
  SELECT * FROM speech_transcripts
  WHERE length(regexp_replace(transcription, '^\s+|\s+$', '', 'g')) > 10
    AND file_path NOT IN (SELECT file_path FROM enriched_calls WHERE file_path IS NOT NULL)
), one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY transcribed_at DESC, call_id DESC, filename DESC, agent_id DESC, transcription DESC) AS rn FROM u) x WHERE rn = 1
)
SELECT call_id, filename, file_path, agent_id, transcription, transcribed_at FROM one
ORDER BY filename ASC NULLS LAST, file_path ASC
LIMIT 100
