-- Independent DuckDB statement of what the fund_feed_load job returns.
SELECT * FROM fund_load
