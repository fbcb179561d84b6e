SELECT u.record_id, u.source_system, u.account_ref, u.security_ref, u.security_ref_type,
       s.security_master_id, u.position_date, u.quantity, u.price, u.market_value, u.cost_basis,
       u.unrealized_gl, s.asset_class, u.currency, u.etl_loaded_at
FROM unioned u
LEFT JOIN security_stub s
  ON (u.security_ref_type = 'CUSIP' AND s.cusip = u.security_ref)
  OR (u.security_ref_type = 'TICKER' AND s.ticker = u.security_ref)
  OR (u.security_ref_type = 'ISIN' AND s.isin = u.security_ref)
