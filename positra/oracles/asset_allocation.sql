-- Independent DuckDB statement of what the asset_allocation job returns.
WITH g AS (SELECT asset_class, SUM(market_value) AS market_value FROM star
  WHERE position_date = DATE '2024-12-31' GROUP BY asset_class)
SELECT asset_class, market_value, SUM(market_value) OVER () AS total_aum,
  CASE WHEN SUM(market_value) OVER () = 0 THEN NULL ELSE CAST(market_value AS DOUBLE) / CAST(SUM(market_value) OVER () AS DOUBLE) END AS share
FROM g ORDER BY market_value DESC
