-- Independent DuckDB statement of what the feed_repair job returns.
WITH cells AS MATERIALIZED (
  SELECT *, row_number() OVER () AS id
  FROM (
    SELECT 'custodian' AS feed, source_file, 'X' AS lot, ACCT_NUM AS account, SEC_CUSIP AS security, 9 AS width, AS_OF_DT AS day,
           UNITS AS quantity, MKT_PRC AS price, MKT_VAL AS value, COST_BASIS AS cost, UNRLZD_GL AS gain, CCY AS currency
    FROM custodian_positions
    UNION ALL
    SELECT 'oms', source_file, lotId, portfolioId, securityTicker, 10, positionDate, quantity, unitPrice, marketValue, lotCostBasis, unrealizedPnL, ccy
    FROM oms_lots
    UNION ALL
    SELECT 'fund', source_file, 'X', fund_code, isin_identifier, 12, nav_date, shares_held, nav_per_share, total_nav_value, book_cost, '0', currency_code
    FROM fund_positions
  )
),
tried AS (
  SELECT *, false AS repaired FROM cells
  UNION ALL
  SELECT feed, source_file,
         CASE WHEN lot IN ('None', 'nan') THEN lot ELSE translate(trim(lot, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') END,
         CASE WHEN account IN ('None', 'nan') THEN account ELSE translate(trim(account, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') END,
         CASE WHEN security IN ('None', 'nan') THEN security ELSE translate(trim(security, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') END,
         width,
         regexp_replace(trim(day, ' '), '^([0-9]{4})/([0-9]{2})/([0-9]{2})$', '\1-\2-\3'),
         replace(trim(quantity, ' '), ',', ''), replace(trim(price, ' '), ',', ''), replace(trim(value, ' '), ',', ''),
         replace(trim(cost, ' '), ',', ''), replace(trim(gain, ' '), ',', ''),
         CASE WHEN currency IN ('None', 'nan') THEN currency ELSE translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') END,
         id, true
  FROM cells
),
valid AS (
  SELECT *
  FROM tried
  WHERE lot NOT IN ('', 'None', 'nan') AND length(lot) <= 20
    AND account NOT IN ('', 'None', 'nan') AND length(account) <= 20
    AND security NOT IN ('', 'None', 'nan') AND length(security) <= width
    AND currency NOT IN ('', 'None', 'nan') AND length(currency) <= 3
    AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(day AS DATE) IS NOT NULL
    AND regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(quantity AS DECIMAL(18,4)) IS NOT NULL
    AND regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(price AS DECIMAL(18,4)) IS NOT NULL
    AND regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(value AS DECIMAL(18,2)) IS NOT NULL
    AND regexp_full_match(cost, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(cost AS DECIMAL(18,2)) IS NOT NULL
    AND regexp_full_match(gain, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(gain AS DECIMAL(18,2)) IS NOT NULL
),
master_keys AS (
  SELECT 'custodian' AS feed, 'account' AS kind, custodian_account_num AS key, account_id AS id FROM account_master
  UNION ALL SELECT 'oms', 'account', portfolio_code, account_id FROM account_master
  UNION ALL SELECT 'fund', 'account', fund_code, account_id FROM account_master
  UNION ALL SELECT 'custodian', 'security', cusip, security_id FROM security_master
  UNION ALL SELECT 'oms', 'security', ticker, security_id FROM security_master
  UNION ALL SELECT 'fund', 'security', isin, security_id FROM security_master
),
usable AS MATERIALIZED (
  SELECT v.*, a.id AS account_id, s.id AS security_id
  FROM valid v
  JOIN master_keys a ON a.kind = 'account' AND a.feed = v.feed AND a.key = v.account
  JOIN master_keys s ON s.kind = 'security' AND s.feed = v.feed AND s.key = v.security
)
SELECT feed, source_file, account_id, security_id, CAST(day AS DATE) AS position_date, CAST(quantity AS DECIMAL(18,4)) AS quantity,
       CAST(price AS DECIMAL(18,4)) AS price, CAST(value AS DECIMAL(18,2)) AS market_value, CAST(cost AS DECIMAL(18,2)) AS cost_basis
FROM usable
WHERE repaired AND id NOT IN (SELECT id FROM usable WHERE NOT repaired)
