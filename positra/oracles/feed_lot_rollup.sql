-- Independent DuckDB statement of what the feed_lot_rollup job returns.
SELECT account_id, security_id, acquisition_date AS position_date, currency,
  CAST(SUM(remaining_quantity) AS DECIMAL(18,4)) AS quantity, MAX(acquisition_price) AS market_price,
  CAST(SUM(ROUND(remaining_quantity * acquisition_price, 2)) AS DECIMAL(18,2)) AS market_value,
  CAST(SUM(cost_basis) AS DECIMAL(18,2)) AS cost_basis, COUNT(*) AS lot_count
FROM gold_lots GROUP BY 1, 2, 3, 4
