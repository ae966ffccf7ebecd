-- Evaluation records of every scored call.
SELECT interaction_id, full_transcript AS transcript,
       CAST(round(overall_qa_score) AS INTEGER) AS expected_score,
       greeting_score AS expected_greeting, empathy_score AS expected_empathy,
       resolution_score AS expected_resolution, compliance_score AS expected_compliance,
       call_summary AS expected_summary
FROM scorecards
