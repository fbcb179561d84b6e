SELECT *,
  CASE WHEN error IS NOT NULL AND length(error) > 0 THEN 'ERROR'
       WHEN answer_rows IS NULL OR len(answer_rows) = 0 THEN 'NO_DATA'
       WHEN raw_value IS NULL THEN 'ERROR'
       WHEN result_type = 'percentage' THEN
            CASE WHEN abs((CASE WHEN ground_truth > 1 AND raw_value < 1 THEN raw_value * 100 ELSE raw_value END) - ground_truth) <= 0.1 THEN 'CORRECT' ELSE 'WRONG' END
       WHEN result_type = 'row_count' THEN CASE WHEN raw_value = ground_truth THEN 'CORRECT' ELSE 'WRONG' END
       WHEN ground_truth = 0 THEN CASE WHEN raw_value = 0 THEN 'CORRECT' ELSE 'WRONG' END
       WHEN abs(raw_value - ground_truth) <= 0.0001 * abs(ground_truth) THEN 'CORRECT'
       ELSE 'WRONG' END AS status,
  CASE WHEN result_type = 'percentage' AND ground_truth > 1 AND raw_value < 1 THEN raw_value * 100 ELSE raw_value END AS cmp_value
FROM typed
