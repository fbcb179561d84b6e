-- Independent DuckDB statement of what the check_foreign_keys job returns.
SELECT check_id, table_name, observed, 0.0 AS expected, observed = 0 AS passed FROM (
SELECT 'fk:gold_positions.account_id' AS check_id, 'gold_positions' AS table_name, CAST(COUNT(*) AS DOUBLE) AS observed FROM gold x WHERE x.account_id IS NULL OR NOT EXISTS (SELECT 1 FROM account_master p WHERE p.account_id = x.account_id)
UNION ALL SELECT 'fk:gold_positions.security_id' AS check_id, 'gold_positions' AS table_name, CAST(COUNT(*) AS DOUBLE) AS observed FROM gold x WHERE x.security_id IS NULL OR NOT EXISTS (SELECT 1 FROM security_master p WHERE p.security_id = x.security_id)
UNION ALL SELECT 'fk:gold_trade_lots.account_id' AS check_id, 'gold_trade_lots' AS table_name, CAST(COUNT(*) AS DOUBLE) AS observed FROM gold_lots x WHERE x.account_id IS NULL OR NOT EXISTS (SELECT 1 FROM account_master p WHERE p.account_id = x.account_id)
UNION ALL SELECT 'fk:gold_trade_lots.security_id' AS check_id, 'gold_trade_lots' AS table_name, CAST(COUNT(*) AS DOUBLE) AS observed FROM gold_lots x WHERE x.security_id IS NULL OR NOT EXISTS (SELECT 1 FROM security_master p WHERE p.security_id = x.security_id)
UNION ALL SELECT 'fk:naive_gold_positions.account_id' AS check_id, 'naive_gold_positions' AS table_name, CAST(COUNT(*) AS DOUBLE) AS observed FROM naive x WHERE x.account_id IS NULL OR NOT EXISTS (SELECT 1 FROM account_master p WHERE p.account_id = x.account_id))
