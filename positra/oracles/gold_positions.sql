-- Independent DuckDB statement of what the gold_positions job returns.
SELECT * FROM gold
