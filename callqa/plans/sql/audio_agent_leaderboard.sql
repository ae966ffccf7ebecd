-- Per-agent leaderboard of the audio calls.
SELECT agent_id, count(*) AS calls_evaluated,
       CASE WHEN count(overall_qa_score) > 0 THEN ((200 * sum(round(overall_qa_score * 1000000)::HUGEINT) + count(overall_qa_score) * 1000000) // (2 * count(overall_qa_score) * 1000000)) / 100.0 END AS avg_score,
       min(overall_qa_score) AS min_score, max(overall_qa_score) AS max_score,
       CASE WHEN count(greeting_score) > 0 THEN ((200 * sum(greeting_score)::HUGEINT + count(greeting_score)) // (2 * count(greeting_score))) / 100.0 END AS avg_greeting,
       CASE WHEN count(empathy_score) > 0 THEN ((200 * sum(empathy_score)::HUGEINT + count(empathy_score)) // (2 * count(empathy_score))) / 100.0 END AS avg_empathy,
       CASE WHEN count(accuracy_score) > 0 THEN ((200 * sum(accuracy_score)::HUGEINT + count(accuracy_score)) // (2 * count(accuracy_score))) / 100.0 END AS avg_accuracy,
       CASE WHEN count(escalation_score) > 0 THEN ((200 * sum(escalation_score)::HUGEINT + count(escalation_score)) // (2 * count(escalation_score))) / 100.0 END AS avg_escalation,
       CASE WHEN count(compliance_score) > 0 THEN ((200 * sum(compliance_score)::HUGEINT + count(compliance_score)) // (2 * count(compliance_score))) / 100.0 END AS avg_compliance,
       count(*) FILTER (WHERE requires_human_review) AS flagged_calls
FROM enriched_calls
GROUP BY agent_id
ORDER BY avg_score DESC NULLS LAST, agent_id ASC NULLS LAST
