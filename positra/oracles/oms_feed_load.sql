-- Independent DuckDB statement of what the oms_feed_load job returns.
SELECT * FROM oms_load
