-- Independent DuckDB statement of what the check_count_balance job returns.
WITH fan AS (
  SELECT u.source_system, u.security_ref_type, u.security_ref,
    GREATEST(1, (SELECT COUNT(*) FROM security_stub s WHERE (u.security_ref_type = 'CUSIP' AND s.cusip = u.security_ref)
      OR (u.security_ref_type = 'TICKER' AND s.ticker = u.security_ref) OR (u.security_ref_type = 'ISIN' AND s.isin = u.security_ref))) AS w
  FROM unioned u
),
x AS (
  SELECT 'balance:silver_vs_feeds' AS check_id, 'silver_positions' AS table_name,
    CAST((SELECT COUNT(*) FROM silver) AS DOUBLE) AS observed, CAST((SELECT SUM(w) FROM fan) AS DOUBLE) AS expected
  UNION ALL
  SELECT 'balance:gold_vs_custodian', 'gold_positions', CAST((SELECT COUNT(*) FROM gold) AS DOUBLE),
    CAST((SELECT COUNT(*) FROM (SELECT DISTINCT ACCT_NUM, SEC_CUSIP, AS_OF_DT FROM custodian_load c
      WHERE ACCT_NUM IN (SELECT custodian_account_num FROM account_master) AND SEC_CUSIP IN (SELECT cusip FROM security_master))) AS DOUBLE))
SELECT check_id, table_name, observed, expected, observed = expected AS passed FROM x
