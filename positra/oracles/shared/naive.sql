SELECT a.account_id, m.security_id AS security_master_id, s.position_date, m.asset_class, s.currency,
       s.price AS avg_price, s.quantity AS total_quantity, s.market_value AS total_market_value,
       CAST(NULL AS DECIMAL(18,2)) AS total_unrealized_gl, s.cost_basis AS total_cost_basis,
       CAST(1 AS INTEGER) AS source_row_count
FROM silver s
JOIN account_master a ON a.fund_code = s.account_ref
LEFT JOIN security_master m ON m.isin = s.security_ref
WHERE s.source_system = 'RUBY'
