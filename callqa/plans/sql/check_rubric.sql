-- Size, weight-sum and completeness checks of each rubric set.
WITH a AS (
  SELECT rubric_set, count(*) AS n, sum(CAST(weight AS DECIMAL(20,6))) AS w,
         count(*) FILTER (WHERE weight IS NULL) AS null_w,
         count(*) FILTER (WHERE criterion IS NULL OR score_1_desc IS NULL OR score_5_desc IS NULL) AS missing
  FROM rubric_criteria GROUP BY rubric_set
)
SELECT rubric_set, 'row_count' AS "check", CASE WHEN n >= 5 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(n AS VARCHAR) || ' criteria' AS detail FROM a
UNION ALL
SELECT rubric_set, 'weight_sum', CASE WHEN null_w = 0 AND abs(w - 1) <= 0.01 THEN 'PASS' ELSE 'FAIL' END,
       'weights sum to ' || coalesce(CAST(w AS VARCHAR), 'NULL') FROM a
UNION ALL
SELECT rubric_set, 'required_fields', CASE WHEN missing = 0 THEN 'PASS' ELSE 'FAIL' END,
       CAST(missing AS VARCHAR) || ' rows missing text or anchors' FROM a
