-- Independent DuckDB statement of what the gold_trade_lots job returns.
SELECT * FROM gold_lots
