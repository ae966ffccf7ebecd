-- Row counts of the audio layers.
SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze_calls
UNION ALL SELECT 'silver', count(*) FROM speech_transcripts
UNION ALL SELECT 'gold', count(*) FROM enriched_calls
UNION ALL SELECT 'index', count(*) FROM embedding_cache WHERE source_kind = 'transcript'
