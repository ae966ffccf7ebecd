-- Whether each transcription is long enough for silver and gold.
SELECT call_id, file_path, n AS n_chars, coalesce(n > 5, false) AS usable_silver, coalesce(n > 10, false) AS usable_gold
FROM (SELECT *, CAST(length(regexp_replace(transcription, '^\s+|\s+$', '', 'g')) AS INTEGER) AS n FROM speech_transcripts) s
