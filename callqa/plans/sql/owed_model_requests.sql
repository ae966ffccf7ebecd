-- Needed requests of both pipelines that have no stored reply.
WITH calls AS (
  SELECT DISTINCT interaction_id AS subject_id FROM utterances WHERE interaction_id IN (SELECT Conversation_ID FROM interactions)
), files AS (
  SELECT DISTINCT file_path AS subject_id FROM speech_transcripts
  WHERE length(regexp_replace(transcription, '^\s+|\s+$', '', 'g')) > 10 AND file_path NOT IN (SELECT file_path FROM enriched_calls)
), needed AS (
  SELECT subject_id, unnest(['sentiment', 'call_category', 'disposition', 'protocol_adherence', 'scorecard']) AS task FROM calls
  UNION ALL SELECT DISTINCT interaction_id, 'judge' FROM scorecards WHERE full_transcript IS NOT NULL
  UNION ALL SELECT subject_id, unnest(['sentiment_detail', 'topics', 'audio_category', 'rubric_assessment']) FROM files
), tried AS (
  SELECT subject_id, task, count(*) AS attempts, count(reply) AS replies,
         first(error ORDER BY requested_at DESC, reply_id DESC) AS last_error
  FROM model_replies GROUP BY subject_id, task
)
SELECT n.subject_id, n.task, coalesce(t.attempts, 0) AS attempts, t.last_error
FROM needed n LEFT JOIN tried t ON t.subject_id = n.subject_id AND t.task = n.task
WHERE coalesce(t.replies, 0) = 0
