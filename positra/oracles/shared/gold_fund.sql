SELECT DISTINCT a.account_id, m.security_id, s.position_date, s.quantity, s.price AS market_price, s.market_value,
       s.cost_basis, CAST(s.market_value - s.cost_basis AS DECIMAL(18,2)) AS unrealized_gain_loss, s.currency,
       'RUBY' AS source_system
FROM silver s
JOIN account_master a ON a.fund_code = s.account_ref
JOIN security_master m ON m.isin = s.security_ref
WHERE s.source_system = 'RUBY'
