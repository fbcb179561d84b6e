-- Independent DuckDB statement of what the collateral_links job returns.
WITH d AS (SELECT account_id, ROW_NUMBER() OVER (ORDER BY account_id) - 1 AS i FROM account_master WHERE strategy_type = 'Derivatives'),
c AS (SELECT account_id, ROW_NUMBER() OVER (ORDER BY account_id) - 1 AS j FROM account_master WHERE strategy_type = 'Cash'),
n AS (SELECT COUNT(*) AS n FROM c)
SELECT d.account_id, c.account_id AS linked_account_id, 'otc_collateral' AS link_type FROM d, n JOIN c ON c.j = d.i % n.n
