-- Independent DuckDB statement of what the check_rollup job returns.
WITH l AS (SELECT account_id, security_id, acquisition_date AS position_date, SUM(remaining_quantity) AS lot_quantity
  FROM gold_lots GROUP BY 1, 2, 3)
SELECT g.account_id, g.security_id, g.position_date, g.quantity AS position_quantity, l.lot_quantity,
  l.lot_quantity IS NULL OR abs(g.quantity - l.lot_quantity) <= 1 AS passed
FROM gold g LEFT JOIN l USING (account_id, security_id, position_date)
