-- Flagged calls, lowest score first, then newest.
SELECT interaction_id, agent_name, queue, overall_qa_score, sentiment, coaching_notes,
       greeting_score, identity_verification_score, empathy_score, compliance_score,
       resolution_score, call_summary, evaluated_at
FROM scorecards
WHERE requires_human_review
ORDER BY overall_qa_score ASC NULLS LAST, evaluated_at DESC, interaction_id ASC
