-- Independent DuckDB statement of what the identifier_crosswalk job returns.
SELECT * FROM (
  SELECT 'account' AS entity, 'CUSTODIAN' AS key_type, custodian_account_num AS key_value, account_id AS canonical_id FROM account_master
  UNION ALL SELECT 'account', 'OMS', portfolio_code, account_id FROM account_master
  UNION ALL SELECT 'account', 'FUND', fund_code, account_id FROM account_master
  UNION ALL SELECT 'security', 'CUSIP', cusip, security_id FROM security_master
  UNION ALL SELECT 'security', 'TICKER', ticker, security_id FROM security_master
  UNION ALL SELECT 'security', 'ISIN', isin, security_id FROM security_master) WHERE key_value IS NOT NULL
