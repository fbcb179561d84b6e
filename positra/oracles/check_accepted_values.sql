-- Independent DuckDB statement of what the check_accepted_values job returns.
SELECT check_id, table_name, observed, 0.0 AS expected, observed = 0 AS passed FROM (
SELECT 'accepted:security_master.asset_class' AS check_id, 'security_master' AS table_name, CAST(COUNT(*) FILTER (WHERE asset_class IS NOT NULL AND asset_class NOT IN ('Equity','Fixed Income','Alternatives','Cash','Real Estate','Commodities')) AS DOUBLE) AS observed FROM security_master
UNION ALL SELECT 'accepted:account_master.account_type' AS check_id, 'account_master' AS table_name, CAST(COUNT(*) FILTER (WHERE account_type IS NOT NULL AND account_type NOT IN ('Individual','Institutional','Trust','Endowment','Fund')) AS DOUBLE) AS observed FROM account_master
UNION ALL SELECT 'accepted:account_master.strategy_type' AS check_id, 'account_master' AS table_name, CAST(COUNT(*) FILTER (WHERE strategy_type IS NOT NULL AND strategy_type NOT IN ('Equities','Fixed Income','Derivatives','Cash')) AS DOUBLE) AS observed FROM account_master
UNION ALL SELECT 'accepted:client_master.client_type' AS check_id, 'client_master' AS table_name, CAST(COUNT(*) FILTER (WHERE client_type IS NOT NULL AND client_type NOT IN ('Individual','Family Office','Institutional','Endowment')) AS DOUBLE) AS observed FROM client_master)
