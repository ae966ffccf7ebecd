-- Per-agent leaderboard; means exact and rounded half-up to 2 dp.
SELECT agent_name,
       count(*) AS calls_evaluated,
       CASE WHEN count(overall_qa_score) > 0 THEN
         ((200 * sum(round(overall_qa_score * 1000000)::HUGEINT) + count(overall_qa_score) * 1000000)
           // (2 * count(overall_qa_score) * 1000000)) / 100.0 END AS avg_score,
       min(overall_qa_score) AS min_score,
       max(overall_qa_score) AS max_score,
       CASE WHEN count(greeting_score) > 0 THEN ((200 * sum(greeting_score)::HUGEINT + count(greeting_score)) // (2 * count(greeting_score))) / 100.0 END AS avg_greeting,
       CASE WHEN count(identity_verification_score) > 0 THEN ((200 * sum(identity_verification_score)::HUGEINT + count(identity_verification_score)) // (2 * count(identity_verification_score))) / 100.0 END AS avg_id_verify,
       CASE WHEN count(empathy_score) > 0 THEN ((200 * sum(empathy_score)::HUGEINT + count(empathy_score)) // (2 * count(empathy_score))) / 100.0 END AS avg_empathy,
       CASE WHEN count(compliance_score) > 0 THEN ((200 * sum(compliance_score)::HUGEINT + count(compliance_score)) // (2 * count(compliance_score))) / 100.0 END AS avg_compliance,
       CASE WHEN count(resolution_score) > 0 THEN ((200 * sum(resolution_score)::HUGEINT + count(resolution_score)) // (2 * count(resolution_score))) / 100.0 END AS avg_resolution,
       count(*) FILTER (WHERE requires_human_review) AS flagged_calls
FROM scorecards
GROUP BY agent_name
ORDER BY avg_score DESC NULLS LAST, agent_name ASC NULLS LAST
