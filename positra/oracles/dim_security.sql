-- Independent DuckDB statement of what the dim_security job returns.
SELECT security_id, security_name, cusip, isin, ticker, asset_class, security_type, currency FROM security_master
