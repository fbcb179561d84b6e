-- Independent DuckDB statement of what the collateral_pools job returns.
WITH RECURSIVE ties AS (
  SELECT account_id AS a, linked_account_id AS b FROM account_links
  UNION SELECT linked_account_id, account_id FROM account_links
),
reached AS (
  SELECT a AS account_id, a AS other FROM ties
  UNION SELECT r.account_id, t.b FROM reached r JOIN ties t ON t.a = r.other
),
members AS (SELECT account_id, min(other) AS pool_id FROM reached GROUP BY ALL),
valued AS (
  SELECT m.*, a.strategy_type,
         coalesce((SELECT sum(market_value) FROM canonical c WHERE c.account_id = m.account_id AND c.position_date = DATE '2024-12-31'), 0) AS market_value
  FROM members m LEFT JOIN account_master a USING (account_id)
),
sums AS (
  SELECT pool_id, count(*) AS pool_accounts, coalesce(sum(market_value) FILTER (strategy_type = 'Derivatives'), 0) AS derivatives_value,
         coalesce(sum(market_value) FILTER (strategy_type = 'Cash'), 0) AS cash_value
  FROM valued GROUP BY ALL
)
SELECT account_id, pool_id, pool_accounts, market_value, derivatives_value, cash_value,
       CASE WHEN derivatives_value <> 0 THEN CAST(cash_value AS DOUBLE) / CAST(derivatives_value AS DOUBLE) END AS coverage
FROM valued JOIN sums USING (pool_id)
