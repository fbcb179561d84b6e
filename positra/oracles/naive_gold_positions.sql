-- Independent DuckDB statement of what the naive_gold_positions job returns.
SELECT * FROM naive
