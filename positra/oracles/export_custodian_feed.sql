-- Independent DuckDB statement of what the export_custodian_feed job returns.
SELECT a.custodian_account_num AS ACCT_NUM, s.cusip AS SEC_CUSIP, c.position_date AS AS_OF_DT, c.quantity AS UNITS,
  c.market_price AS MKT_PRC, c.market_value AS MKT_VAL, c.cost_basis AS COST_BASIS, c.unrealized_gain_loss AS UNRLZD_GL, s.currency AS CCY
FROM canonical c JOIN account_master a ON a.account_id = c.account_id JOIN security_master s ON s.security_id = c.security_id
