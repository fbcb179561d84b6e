-- Independent DuckDB statement of what the check_key_subset job returns.
SELECT check_id, table_name, observed, 0.0 AS expected, observed = 0 AS passed FROM (
SELECT 'subset:custodian.account' AS check_id, 'custodian_positions' AS table_name, CAST(COUNT(*) AS DOUBLE) AS observed FROM
  (SELECT DISTINCT ACCT_NUM AS k FROM custodian_load WHERE ACCT_NUM NOT IN (SELECT custodian_account_num FROM account_master WHERE custodian_account_num IS NOT NULL))
UNION ALL SELECT 'subset:custodian.security' AS check_id, 'custodian_positions' AS table_name, CAST(COUNT(*) AS DOUBLE) AS observed FROM
  (SELECT DISTINCT SEC_CUSIP AS k FROM custodian_load WHERE SEC_CUSIP NOT IN (SELECT cusip FROM security_master WHERE cusip IS NOT NULL))
UNION ALL SELECT 'subset:oms.account' AS check_id, 'oms_lots' AS table_name, CAST(COUNT(*) AS DOUBLE) AS observed FROM
  (SELECT DISTINCT PORTFOLIO_ID AS k FROM oms_load WHERE PORTFOLIO_ID NOT IN (SELECT portfolio_code FROM account_master WHERE portfolio_code IS NOT NULL))
UNION ALL SELECT 'subset:oms.security' AS check_id, 'oms_lots' AS table_name, CAST(COUNT(*) AS DOUBLE) AS observed FROM
  (SELECT DISTINCT SECURITY_TICKER AS k FROM oms_load WHERE SECURITY_TICKER NOT IN (SELECT ticker FROM security_master WHERE ticker IS NOT NULL))
UNION ALL SELECT 'subset:fund.account' AS check_id, 'fund_positions' AS table_name, CAST(COUNT(*) AS DOUBLE) AS observed FROM
  (SELECT DISTINCT FUND_CODE AS k FROM fund_load WHERE FUND_CODE NOT IN (SELECT fund_code FROM account_master WHERE fund_code IS NOT NULL))
UNION ALL SELECT 'subset:fund.security' AS check_id, 'fund_positions' AS table_name, CAST(COUNT(*) AS DOUBLE) AS observed FROM
  (SELECT DISTINCT ISIN_IDENTIFIER AS k FROM fund_load WHERE ISIN_IDENTIFIER NOT IN (SELECT isin FROM security_master WHERE isin IS NOT NULL)))
