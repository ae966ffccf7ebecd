-- All lines of the call with the smallest id, in line order.
SELECT line_num, date_time, participant, participant_type, transcribed_text
FROM utterances
WHERE interaction_id = (SELECT min(interaction_id) FROM utterances)
ORDER BY line_num ASC, transcribed_text ASC NULLS LAST
