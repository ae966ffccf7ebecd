-- Headline KPIs of the text scorecards.
SELECT count(*) AS total_calls_evaluated,
       CASE WHEN count(overall_qa_score) > 0 THEN
         ((200 * sum(round(overall_qa_score * 1000000)::HUGEINT) + count(overall_qa_score) * 1000000)
           // (2 * count(overall_qa_score) * 1000000)) / 100.0 END AS avg_qa_score,
       count(*) FILTER (WHERE requires_human_review) AS flagged_for_review,
       CASE WHEN count(*) > 0 THEN
         ((2000 * (count(*) FILTER (WHERE requires_human_review))::HUGEINT + count(*)) // (2 * count(*))) / 10.0 END AS pct_flagged,
       CASE WHEN count(greeting_score) > 0 THEN ((200 * sum(greeting_score)::HUGEINT + count(greeting_score)) // (2 * count(greeting_score))) / 100.0 END AS avg_greeting,
       CASE WHEN count(identity_verification_score) > 0 THEN ((200 * sum(identity_verification_score)::HUGEINT + count(identity_verification_score)) // (2 * count(identity_verification_score))) / 100.0 END AS avg_identity_check,
       CASE WHEN count(empathy_score) > 0 THEN ((200 * sum(empathy_score)::HUGEINT + count(empathy_score)) // (2 * count(empathy_score))) / 100.0 END AS avg_empathy,
       CASE WHEN count(compliance_score) > 0 THEN ((200 * sum(compliance_score)::HUGEINT + count(compliance_score)) // (2 * count(compliance_score))) / 100.0 END AS avg_compliance,
       CASE WHEN count(resolution_score) > 0 THEN ((200 * sum(resolution_score)::HUGEINT + count(resolution_score)) // (2 * count(resolution_score))) / 100.0 END AS avg_resolution,
       CASE WHEN count(greeting_adherence) > 0 THEN
         ((2000 * sum(round(greeting_adherence * 1000000)::HUGEINT) + count(greeting_adherence) * 1000000)
           // (2 * count(greeting_adherence) * 1000000)) / 1000.0 END AS avg_script_adherence
FROM scorecards
