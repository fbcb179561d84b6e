SELECT DISTINCT
       md5(a.account_id || '|' || m.security_id || '|' || strftime(s.position_date, '%Y-%m-%d')) AS position_id,
       a.account_id, m.security_id, s.position_date, s.quantity, s.price AS market_price, s.market_value,
       s.cost_basis, CAST(COALESCE(s.unrealized_gl, s.market_value - s.cost_basis) AS DECIMAL(18,2)) AS unrealized_gain_loss,
       s.currency
FROM silver s
JOIN account_master a ON a.custodian_account_num = s.account_ref
JOIN security_master m ON m.cusip = s.security_ref
WHERE s.source_system = 'TOPAZ'
