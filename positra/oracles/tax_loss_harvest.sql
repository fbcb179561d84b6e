-- Independent DuckDB statement of what the tax_loss_harvest job returns.
WITH valued AS (
  SELECT l.*, CAST(ROUND(l.remaining_quantity * c.close_price, 2) AS DECIMAL(18,2)) AS market_value
  FROM book_lots l JOIN (SELECT DISTINCT security_id, close_price FROM security_prices WHERE price_date = DATE '2024-12-31') c
    ON c.security_id = l.security_id
  WHERE l.acquisition_date <= DATE '2024-12-31' AND l.remaining_quantity > 0
)
SELECT lot_id, account_id, security_id, acquisition_date,
       CASE WHEN DATE '2024-12-31' > acquisition_date + INTERVAL 1 YEAR THEN 'long' ELSE 'short' END AS term,
       market_value, cost_basis, market_value - cost_basis AS unrealized_gain_loss,
       EXISTS (SELECT 1 FROM book_lots o WHERE o.account_id = v.account_id AND o.security_id = v.security_id AND o.lot_id <> v.lot_id
               AND o.acquisition_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31') AS recent_purchase
FROM valued v WHERE market_value < cost_basis
