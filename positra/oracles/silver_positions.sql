-- Independent DuckDB statement of what the silver_positions job returns.
SELECT * FROM silver
