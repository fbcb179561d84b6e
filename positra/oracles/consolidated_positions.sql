-- Independent DuckDB statement of what the consolidated_positions job returns.
WITH clear_lots AS (
  SELECT * FROM gold_lots
  WHERE (lot_id, acquisition_date) IN (SELECT (lot_id, acquisition_date) FROM gold_lots GROUP BY lot_id, acquisition_date HAVING count(DISTINCT security_id) = 1)
),
every AS (
  SELECT 1 AS trust, 'custodian' AS source, account_id, security_id, position_date, quantity, market_price, market_value, cost_basis, unrealized_gain_loss FROM gold
  UNION ALL
  SELECT 2, 'fund', account_id, security_id, position_date, quantity, market_price, NULL, cost_basis, NULL FROM gold_fund
  UNION ALL
  SELECT 3, 'oms', account_id, security_id, acquisition_date, sum(remaining_quantity), max(acquisition_price), NULL, sum(cost_basis), NULL
  FROM clear_lots GROUP BY account_id, security_id, acquisition_date
),
best AS (
  SELECT * FROM every
  QUALIFY row_number() OVER (PARTITION BY account_id, security_id, position_date ORDER BY trust, quantity DESC, market_price DESC, market_value DESC, cost_basis DESC) = 1
),
custodian_closes AS (SELECT security_id, position_date, max(market_price) AS price FROM gold GROUP BY ALL),
priced AS (
  SELECT b.*, CASE WHEN source = 'custodian' THEN market_price ELSE coalesce(c.price, market_price) END AS used
  FROM best b LEFT JOIN custodian_closes c USING (security_id, position_date)
),
valued AS (
  SELECT *, CASE WHEN source = 'custodian' THEN market_value ELSE round(CAST(quantity AS DECIMAL(19,4)) * CAST(used AS DECIMAL(18,4)), 2) END AS value FROM priced
)
SELECT account_id, security_id, position_date, source, quantity, used AS market_price, value AS market_value, cost_basis,
       CASE WHEN source = 'custodian' THEN unrealized_gain_loss ELSE value - cost_basis END AS unrealized_gain_loss
FROM valued
