-- A fresh rubric table receives every rubric row.
SELECT rubric_set, rubric_id, category, criterion, score_1_desc, score_3_desc, score_5_desc, weight
FROM rubric_criteria
