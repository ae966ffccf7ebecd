-- Typed utterance export.
SELECT interaction_id, line_num,
       CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN timezone('UTC', try_strptime(date_time, '%Y-%m-%d %H:%M:%S')) END AS utterance_time,
       CASE WHEN lower(trim(participant_type, ' ' || chr(9) || chr(10) || chr(13))) IN ('internal', 'external')
            THEN lower(trim(participant_type, ' ' || chr(9) || chr(10) || chr(13))) END AS speaker,
       transcribed_text,
       CASE WHEN regexp_full_match(transcript_start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN timezone('UTC', try_strptime(transcript_start_time, '%Y-%m-%d %H:%M:%S')) END AS call_start,
       CASE WHEN regexp_full_match(transcript_end_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN timezone('UTC', try_strptime(transcript_end_time, '%Y-%m-%d %H:%M:%S')) END AS call_end,
       CASE WHEN regexp_full_match(trim(transcript_duration), '[+-]?\d{1,18}') THEN CAST(trim(transcript_duration) AS BIGINT) END AS duration_seconds,
       direction, exported_at
FROM utterances
