-- Gold transcripts to embed and cached paths to drop.
WITH h AS (
  SELECT file_path, min(sha256(transcription)) AS text_sha FROM enriched_calls
  WHERE transcription IS NOT NULL GROUP BY file_path
), cur AS (
  SELECT DISTINCT source_key AS file_path, text_sha FROM embedding_cache
  WHERE source_kind = 'transcript' AND embedding IS NOT NULL AND len(embedding) = 32
)
SELECT h.file_path, 'embed' AS action, h.text_sha FROM h
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.file_path = h.file_path AND cur.text_sha = h.text_sha)
UNION ALL
SELECT DISTINCT source_key, 'drop', CAST(NULL AS VARCHAR) FROM embedding_cache
WHERE source_kind = 'transcript'
  AND source_key NOT IN (SELECT file_path FROM enriched_calls WHERE file_path IS NOT NULL)
