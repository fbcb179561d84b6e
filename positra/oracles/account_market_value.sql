-- Independent DuckDB statement of what the account_market_value job returns.
SELECT a.account_id, a.account_name,
  (SELECT SUM(g.market_value) FROM gold g JOIN security_master s ON s.security_id = g.security_id
    WHERE g.account_id = a.account_id) AS market_value
FROM account_master a WHERE a.account_id = 'ACC-0000007'
