-- One-row health summary of the scorecard table.
SELECT count(*) AS total_scored,
       count(greeting_score) AS scores_parsed_ok,
       CASE WHEN count(overall_qa_score) > 0 THEN
         ((200 * sum(round(overall_qa_score * 1000000)::HUGEINT) + count(overall_qa_score) * 1000000)
           // (2 * count(overall_qa_score) * 1000000)) / 100.0 END AS avg_overall_qa,
       CASE WHEN count(greeting_adherence) > 0 THEN
         ((2000 * sum(round(greeting_adherence * 1000000)::HUGEINT) + count(greeting_adherence) * 1000000)
           // (2 * count(greeting_adherence) * 1000000)) / 1000.0 END AS avg_greeting_adherence,
       count(*) FILTER (WHERE requires_human_review) AS flagged_for_review
FROM scorecards
