SELECT answer_id, run_id, tier, question_id, status,
  CASE WHEN status IN ('CORRECT', 'WRONG') THEN cmp_value END AS value,
  ground_truth,
  CASE WHEN status NOT IN ('CORRECT', 'WRONG') THEN NULL
       WHEN result_type IN ('percentage', 'row_count') THEN cmp_value - ground_truth
       WHEN ground_truth = 0 THEN CASE WHEN cmp_value = 0 THEN 0.0 END
       ELSE round((cmp_value - ground_truth) / abs(ground_truth) * 100, 4) END AS variance
FROM graded
