-- One prompt block per rubric set, lines in rubric_id order.
SELECT rubric_set,
       string_agg(category || ' (weight ' || printf('%.2f', weight) || '): ' || criterion ||
                  CASE WHEN rubric_set = 'audio'
                       THEN ' | 1: ' || score_1_desc || ' | 3: ' || score_3_desc || ' | 5: ' || score_5_desc
                       ELSE '' END, chr(10) ORDER BY rubric_id) AS prompt_block,
       count(*) AS n_criteria, sum(weight) AS total_weight
FROM rubric_criteria
GROUP BY rubric_set
