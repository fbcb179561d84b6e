SELECT q.question_id, q.result_type, t.ground_truth FROM questions q LEFT JOIN truth_long t USING (question_id)
