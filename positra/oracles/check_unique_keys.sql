-- Independent DuckDB statement of what the check_unique_keys job returns.
SELECT check_id, table_name, observed, 0.0 AS expected, observed = 0 AS passed FROM (
SELECT 'unique:client_master.client_id' AS check_id, 'client_master' AS table_name, CAST(COUNT(client_id) - COUNT(DISTINCT client_id) AS DOUBLE) AS observed FROM client_master
UNION ALL SELECT 'unique:account_master.account_id' AS check_id, 'account_master' AS table_name, CAST(COUNT(account_id) - COUNT(DISTINCT account_id) AS DOUBLE) AS observed FROM account_master
UNION ALL SELECT 'unique:security_master.security_id' AS check_id, 'security_master' AS table_name, CAST(COUNT(security_id) - COUNT(DISTINCT security_id) AS DOUBLE) AS observed FROM security_master
UNION ALL SELECT 'unique:security_master.ticker' AS check_id, 'security_master' AS table_name, CAST(COUNT(ticker) - COUNT(DISTINCT ticker) AS DOUBLE) AS observed FROM security_master
UNION ALL SELECT 'unique:security_stub.security_master_id' AS check_id, 'security_stub' AS table_name, CAST(COUNT(security_master_id) - COUNT(DISTINCT security_master_id) AS DOUBLE) AS observed FROM security_stub
UNION ALL SELECT 'unique:gold_positions.position_id' AS check_id, 'gold_positions' AS table_name, CAST(COUNT(position_id) - COUNT(DISTINCT position_id) AS DOUBLE) AS observed FROM gold)
