-- Independent DuckDB statement of what the stub_master_build job returns.
SELECT cusip, isin, ticker, security_id AS security_master_id, asset_class FROM security_master
WHERE COALESCE(CAST(regexp_extract(security_id, '([0-9]+)$', 1) AS BIGINT) % 20 NOT IN (3, 11, 18), TRUE)
