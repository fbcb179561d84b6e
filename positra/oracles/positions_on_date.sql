-- Independent DuckDB statement of what the positions_on_date job returns.
SELECT account_id, account_name, security_id, security_name, quantity, market_value,
  unrealized_gain_loss FROM star WHERE position_date = DATE '2024-12-31'
ORDER BY account_id, market_value DESC, security_id
