-- Word count and length class of every transcription.
SELECT call_id, file_path, wc AS word_count,
       CASE WHEN wc < 100 THEN 'short' WHEN wc < 500 THEN 'medium' ELSE 'long' END AS duration_hint
FROM (SELECT *, CAST(coalesce(len(regexp_extract_all(transcription, '\S+')), 0) AS INTEGER) AS wc FROM speech_transcripts) s
