-- Independent DuckDB statement of what the household_rollup job returns.
WITH pa AS (SELECT account_id, SUM(market_value) AS mv, COUNT(*) AS n FROM gold WHERE position_date = DATE '2024-12-31' GROUP BY 1),
lk AS (SELECT account_id, COUNT(*) AS links FROM account_links GROUP BY 1),
r AS (SELECT pa.account_id, a.client_id, pa.mv, pa.n, COALESCE(lk.links, 0) AS links FROM pa LEFT JOIN account_master a USING (account_id) LEFT JOIN lk USING (account_id)),
g AS (
  SELECT 'account' AS level, client_id, account_id, SUM(mv) AS market_value, SUM(n) AS positions, SUM(links) AS links FROM r GROUP BY client_id, account_id
  UNION ALL SELECT 'client', client_id, NULL, SUM(mv), SUM(n), SUM(links) FROM r GROUP BY client_id
  UNION ALL SELECT 'total', NULL, NULL, SUM(mv), SUM(n), SUM(links) FROM r)
SELECT g.level, g.client_id, c.client_name, g.account_id, CAST(g.market_value AS DECIMAL(28,2)) AS market_value, g.positions, g.links
FROM g LEFT JOIN (SELECT client_id, MIN(client_name) AS client_name FROM client_master GROUP BY 1) c ON c.client_id = g.client_id
