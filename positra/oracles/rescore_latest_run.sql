-- Independent DuckDB statement of what the rescore_latest_run job returns.
SELECT * FROM scored WHERE run_id = (SELECT MAX(run_id) FROM tier_answers)
