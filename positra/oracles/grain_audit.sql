-- Independent DuckDB statement of what the grain_audit job returns.
SELECT source_system, position_date, COUNT(*) AS rows,
  COUNT(DISTINCT account_ref) AS distinct_accounts, COUNT(DISTINCT (account_ref, security_ref)) AS distinct_holdings,
  CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT (account_ref, security_ref)) AS rows_per_holding
FROM silver GROUP BY 1, 2
