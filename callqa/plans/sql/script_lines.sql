-- First and last agent utterance of each call.
SELECT interaction_id,
       arg_min(CASE WHEN agent THEN transcribed_text END, CASE WHEN agent THEN struct_pack(n := line_num, t := transcribed_text) END) AS greeting,
       arg_max(CASE WHEN agent THEN transcribed_text END, CASE WHEN agent THEN struct_pack(n := line_num, t := transcribed_text) END) AS closing
FROM (SELECT *, lower(trim(participant_type)) = 'internal' AND transcribed_text IS NOT NULL AS agent
      FROM utterances) u
GROUP BY interaction_id
