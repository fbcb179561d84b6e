-- Independent DuckDB statement of what the sleeve_pct_of_aum job returns.
SELECT CASE WHEN SUM(market_value) = 0 OR SUM(market_value) IS NULL THEN NULL ELSE
  100.0 * CAST(SUM(CASE WHEN asset_class = 'Fixed Income' THEN market_value ELSE 0 END) AS DOUBLE) / CAST(SUM(market_value) AS DOUBLE) END AS pct
FROM star WHERE position_date = DATE '2024-12-31'
