-- Independent DuckDB statement of what the row_count_audit job returns.
SELECT 'bronze' AS tier, 'custodian_feed_load' AS table_name, COUNT(*) AS row_count FROM custodian_load
UNION ALL SELECT 'bronze', 'oms_feed_load', COUNT(*) FROM oms_load
UNION ALL SELECT 'bronze', 'fund_feed_load', COUNT(*) FROM fund_load
UNION ALL SELECT 'silver', 'silver_positions', COUNT(*) FROM silver
UNION ALL SELECT 'gold_naive', 'naive_gold_positions', COUNT(*) FROM naive
UNION ALL SELECT 'gold', 'dim_account', COUNT(*) FROM account_master
UNION ALL SELECT 'gold', 'dim_security', COUNT(*) FROM security_master
UNION ALL SELECT 'gold', 'gold_positions', COUNT(*) FROM gold
UNION ALL SELECT 'gold', 'gold_trade_lots', COUNT(*) FROM gold_lots
