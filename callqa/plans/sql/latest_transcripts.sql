-- The ten latest transcriptions with word counts and previews.
SELECT filename, agent_id,
       CAST(coalesce(len(regexp_extract_all(transcription, '\S+')), 0) AS INTEGER) AS word_count,
       substring(transcription, 1, 120) AS transcription_preview,
       transcribed_at
FROM speech_transcripts
WHERE transcribed_at IS NOT NULL
ORDER BY transcribed_at DESC, file_path ASC, call_id ASC
LIMIT 10
