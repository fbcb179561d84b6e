SELECT DISTINCT s.record_id AS lot_id, a.account_id, m.security_id, s.position_date AS acquisition_date,
       s.price AS acquisition_price, s.quantity AS remaining_quantity, s.cost_basis, s.currency,
       'EMERALD' AS source_system
FROM silver s
JOIN account_master a ON a.portfolio_code = s.account_ref
JOIN security_master m ON m.ticker = s.security_ref
WHERE s.source_system = 'EMERALD'
