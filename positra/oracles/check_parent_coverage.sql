-- Independent DuckDB statement of what the check_parent_coverage job returns.
WITH x AS (
  SELECT 'coverage:client_accounts' AS check_id, 'client_master' AS table_name,
    CAST((SELECT COUNT(*) FROM client_master c WHERE NOT EXISTS (SELECT 1 FROM account_master a WHERE a.client_id = c.client_id)) AS DOUBLE) AS observed
  UNION ALL SELECT 'coverage:stub_used', 'security_stub',
    CAST((SELECT COUNT(*) FROM (SELECT DISTINCT security_master_id FROM security_stub WHERE security_master_id IS NOT NULL) s
          WHERE NOT EXISTS (SELECT 1 FROM silver v WHERE v.security_master_id = s.security_master_id)) AS DOUBLE)
  UNION ALL SELECT 'coverage:derivatives_links', 'account_master',
    CAST((SELECT COUNT(*) FROM account_master a WHERE strategy_type = 'Derivatives' AND NOT EXISTS
          (SELECT 1 FROM account_links l WHERE l.account_id = a.account_id AND l.link_type = 'otc_collateral')) AS DOUBLE))
SELECT check_id, table_name, observed, 0.0 AS expected, observed = 0 AS passed FROM x
