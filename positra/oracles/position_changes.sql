-- Independent DuckDB statement of what the position_changes job returns.
WITH snapshots AS (
  SELECT account_id, security_id, position_date, SUM(quantity) AS quantity, SUM(market_value) AS market_value,
         COUNT(*) AS report_rows
  FROM gold
  GROUP BY account_id, security_id, position_date
),
ordered AS (
  SELECT *,
         LAG(position_date) OVER w AS previous_date,
         LAG(quantity) OVER w AS previous_quantity,
         LAG(market_value) OVER w AS previous_market_value
  FROM snapshots
  WINDOW w AS (PARTITION BY account_id, security_id ORDER BY position_date)
)
SELECT account_id, security_id, position_date, previous_date, report_rows,
       quantity, previous_quantity, quantity - previous_quantity AS quantity_change,
       market_value, previous_market_value, market_value - previous_market_value AS value_change,
       CASE
         WHEN previous_date IS NULL THEN 'opened'
         WHEN quantity = previous_quantity AND market_value = previous_market_value THEN 'unchanged'
         ELSE 'changed'
       END AS status
FROM ordered
