-- Independent DuckDB statement of what the score_answers job returns.
SELECT * FROM scored
