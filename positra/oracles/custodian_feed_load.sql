-- Independent DuckDB statement of what the custodian_feed_load job returns.
SELECT * FROM custodian_load
