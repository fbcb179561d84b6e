-- Independent DuckDB statement of what the gold_positions_fund job returns.
SELECT * FROM gold_fund
