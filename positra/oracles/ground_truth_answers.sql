-- Independent DuckDB statement of what the ground_truth_answers job returns.
SELECT * FROM truth
