-- Stitched conversations with call metadata, one row per call present in both exports.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY interaction_id
           ORDER BY line_num NULLS FIRST, exported_at DESC, direction NULLS FIRST, transcript_start_time NULLS FIRST,
                    transcript_end_time NULLS FIRST, transcript_duration NULLS FIRST) AS rn
  FROM utterances
), header AS (
  SELECT interaction_id, direction, transcript_start_time, transcript_end_time, transcript_duration
  FROM ranked WHERE rn = 1
), lines AS (
  SELECT interaction_id,
         count(*) AS num_utterances,
         coalesce(string_agg(
           CASE WHEN transcribed_text IS NOT NULL THEN
             CASE WHEN date_time IS NULL THEN upper(trim(participant_type)) || ': ' || transcribed_text
                  ELSE '[' || date_time || '] ' || upper(trim(participant_type)) || ': ' || transcribed_text END
           END, chr(10)
           ORDER BY line_num, transcribed_text,
             CASE WHEN date_time IS NULL THEN upper(trim(participant_type)) || ': ' || transcribed_text
                  ELSE '[' || date_time || '] ' || upper(trim(participant_type)) || ': ' || transcribed_text END), '') AS full_transcript
  FROM utterances GROUP BY interaction_id
), meta AS (
  SELECT Conversation_ID AS interaction_id, Users AS agent_name, Queue AS queue, Skills AS skills,
         Languages AS language, Wrap_up AS wrap_up, Division AS division, Duration AS call_duration_seconds
  FROM (SELECT *, row_number() OVER (PARTITION BY Conversation_ID
          ORDER BY Users NULLS FIRST, Queue NULLS FIRST, Skills NULLS FIRST, Languages NULLS FIRST,
                   Wrap_up NULLS FIRST, Division NULLS FIRST, Duration NULLS FIRST) AS rn
        FROM interactions WHERE Conversation_ID IS NOT NULL) i
  WHERE rn = 1
)
SELECT h.interaction_id, h.direction, h.transcript_start_time, h.transcript_end_time,
       h.transcript_duration, l.full_transcript, l.num_utterances, m.agent_name, m.queue,
       m.skills, m.language, m.wrap_up, m.division, m.call_duration_seconds
FROM header h
JOIN lines l USING (interaction_id)
JOIN meta m USING (interaction_id)
