-- Independent DuckDB statement of what the loss_positions job returns.
SELECT account_id, account_name, security_name, asset_class, position_date,
  market_value, cost_basis, unrealized_gain_loss FROM star WHERE unrealized_gain_loss < -10000
ORDER BY unrealized_gain_loss, account_id, security_name
