-- Audio calls flagged for review, lowest score first, then newest.
SELECT call_id, agent_id, queue_type, overall_qa_score, greeting_score, empathy_score, accuracy_score,
       escalation_score, compliance_score, compliance_flags, coaching_notes, evaluated_at, file_path
FROM enriched_calls
WHERE requires_human_review
ORDER BY overall_qa_score ASC NULLS LAST, evaluated_at DESC, file_path ASC
