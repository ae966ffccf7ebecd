-- The 20 lowest-scored calls.
SELECT interaction_id, agent_name, queue, sentiment, call_category, disposition,
       protocol_adherence, overall_qa_score, greeting_score, empathy_score, resolution_score,
       requires_human_review, call_summary, coaching_notes
FROM scorecards
WHERE overall_qa_score IS NOT NULL
ORDER BY overall_qa_score ASC, interaction_id ASC
LIMIT 20
