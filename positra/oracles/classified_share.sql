-- Independent DuckDB statement of what the classified_share job returns.
WITH d AS (SELECT * FROM silver WHERE position_date = DATE '2024-12-31'),
g AS (SELECT asset_class, SUM(market_value) AS market_value FROM d GROUP BY asset_class),
t AS (SELECT SUM(market_value) AS total_all, SUM(market_value) FILTER (WHERE asset_class IS NOT NULL) AS total_cls FROM d)
SELECT g.asset_class, g.market_value,
  CASE WHEN t.total_all = 0 THEN NULL ELSE CAST(g.market_value AS DOUBLE) / CAST(t.total_all AS DOUBLE) END AS share_all,
  CASE WHEN t.total_cls = 0 THEN NULL ELSE CAST(g.market_value AS DOUBLE) / CAST(t.total_cls AS DOUBLE) END AS share_classified
FROM g, t WHERE g.asset_class IS NOT NULL
