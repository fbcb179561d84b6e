-- Independent DuckDB statement of what the feed_load_errors job returns.
SELECT * FROM (SELECT 'custodian' AS feed, source_file, 'ACCT_NUM' AS "column", ACCT_NUM AS cell, CASE WHEN (CASE WHEN ACCT_NUM IN ('', 'None', 'nan') THEN NULL ELSE ACCT_NUM END) IS NULL THEN 'null' ELSE CASE WHEN length(ACCT_NUM) > 20 THEN 'too_long' END END AS reason FROM custodian_positions
UNION ALL SELECT 'custodian' AS feed, source_file, 'SEC_CUSIP' AS "column", SEC_CUSIP AS cell, CASE WHEN (CASE WHEN SEC_CUSIP IN ('', 'None', 'nan') THEN NULL ELSE SEC_CUSIP END) IS NULL THEN 'null' ELSE CASE WHEN length(SEC_CUSIP) > 9 THEN 'too_long' END END AS reason FROM custodian_positions
UNION ALL SELECT 'custodian' AS feed, source_file, 'AS_OF_DT' AS "column", AS_OF_DT AS cell, CASE WHEN (CASE WHEN AS_OF_DT IN ('', 'None', 'nan') THEN NULL ELSE AS_OF_DT END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(AS_OF_DT, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(AS_OF_DT AS DATE) IS NOT NULL) THEN 'bad_date' END END AS reason FROM custodian_positions
UNION ALL SELECT 'custodian' AS feed, source_file, 'UNITS' AS "column", UNITS AS cell, CASE WHEN (CASE WHEN UNITS IN ('', 'None', 'nan') THEN NULL ELSE UNITS END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(UNITS, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(UNITS AS DECIMAL(18,4)) IS NOT NULL) THEN 'bad_number' END END AS reason FROM custodian_positions
UNION ALL SELECT 'custodian' AS feed, source_file, 'MKT_PRC' AS "column", MKT_PRC AS cell, CASE WHEN (CASE WHEN MKT_PRC IN ('', 'None', 'nan') THEN NULL ELSE MKT_PRC END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(MKT_PRC, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(MKT_PRC AS DECIMAL(18,4)) IS NOT NULL) THEN 'bad_number' END END AS reason FROM custodian_positions
UNION ALL SELECT 'custodian' AS feed, source_file, 'MKT_VAL' AS "column", MKT_VAL AS cell, CASE WHEN (CASE WHEN MKT_VAL IN ('', 'None', 'nan') THEN NULL ELSE MKT_VAL END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(MKT_VAL, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(MKT_VAL AS DECIMAL(18,2)) IS NOT NULL) THEN 'bad_number' END END AS reason FROM custodian_positions
UNION ALL SELECT 'custodian' AS feed, source_file, 'COST_BASIS' AS "column", COST_BASIS AS cell, CASE WHEN (CASE WHEN COST_BASIS IN ('', 'None', 'nan') THEN NULL ELSE COST_BASIS END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(COST_BASIS, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(COST_BASIS AS DECIMAL(18,2)) IS NOT NULL) THEN 'bad_number' END END AS reason FROM custodian_positions
UNION ALL SELECT 'custodian' AS feed, source_file, 'UNRLZD_GL' AS "column", UNRLZD_GL AS cell, CASE WHEN (CASE WHEN UNRLZD_GL IN ('', 'None', 'nan') THEN NULL ELSE UNRLZD_GL END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(UNRLZD_GL, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(UNRLZD_GL AS DECIMAL(18,2)) IS NOT NULL) THEN 'bad_number' END END AS reason FROM custodian_positions
UNION ALL SELECT 'custodian' AS feed, source_file, 'CCY' AS "column", CCY AS cell, CASE WHEN (CASE WHEN CCY IN ('', 'None', 'nan') THEN NULL ELSE CCY END) IS NULL THEN 'null' ELSE CASE WHEN length(CCY) > 3 THEN 'too_long' END END AS reason FROM custodian_positions) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (SELECT 'oms' AS feed, source_file, 'lotId' AS "column", lotId AS cell, CASE WHEN (CASE WHEN lotId IN ('', 'None', 'nan') THEN NULL ELSE lotId END) IS NULL THEN 'null' ELSE CASE WHEN length(lotId) > 20 THEN 'too_long' END END AS reason FROM oms_lots
UNION ALL SELECT 'oms' AS feed, source_file, 'portfolioId' AS "column", portfolioId AS cell, CASE WHEN (CASE WHEN portfolioId IN ('', 'None', 'nan') THEN NULL ELSE portfolioId END) IS NULL THEN 'null' ELSE CASE WHEN length(portfolioId) > 20 THEN 'too_long' END END AS reason FROM oms_lots
UNION ALL SELECT 'oms' AS feed, source_file, 'securityTicker' AS "column", securityTicker AS cell, CASE WHEN (CASE WHEN securityTicker IN ('', 'None', 'nan') THEN NULL ELSE securityTicker END) IS NULL THEN 'null' ELSE CASE WHEN length(securityTicker) > 10 THEN 'too_long' END END AS reason FROM oms_lots
UNION ALL SELECT 'oms' AS feed, source_file, 'positionDate' AS "column", positionDate AS cell, CASE WHEN (CASE WHEN positionDate IN ('', 'None', 'nan') THEN NULL ELSE positionDate END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(positionDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(positionDate AS DATE) IS NOT NULL) THEN 'bad_date' END END AS reason FROM oms_lots
UNION ALL SELECT 'oms' AS feed, source_file, 'quantity' AS "column", quantity AS cell, CASE WHEN (CASE WHEN quantity IN ('', 'None', 'nan') THEN NULL ELSE quantity END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(quantity AS DECIMAL(18,4)) IS NOT NULL) THEN 'bad_number' END END AS reason FROM oms_lots
UNION ALL SELECT 'oms' AS feed, source_file, 'unitPrice' AS "column", unitPrice AS cell, CASE WHEN (CASE WHEN unitPrice IN ('', 'None', 'nan') THEN NULL ELSE unitPrice END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(unitPrice, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(unitPrice AS DECIMAL(18,4)) IS NOT NULL) THEN 'bad_number' END END AS reason FROM oms_lots
UNION ALL SELECT 'oms' AS feed, source_file, 'marketValue' AS "column", marketValue AS cell, CASE WHEN (CASE WHEN marketValue IN ('', 'None', 'nan') THEN NULL ELSE marketValue END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(marketValue, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(marketValue AS DECIMAL(18,2)) IS NOT NULL) THEN 'bad_number' END END AS reason FROM oms_lots
UNION ALL SELECT 'oms' AS feed, source_file, 'lotCostBasis' AS "column", lotCostBasis AS cell, CASE WHEN (CASE WHEN lotCostBasis IN ('', 'None', 'nan') THEN NULL ELSE lotCostBasis END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(lotCostBasis, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(lotCostBasis AS DECIMAL(18,2)) IS NOT NULL) THEN 'bad_number' END END AS reason FROM oms_lots
UNION ALL SELECT 'oms' AS feed, source_file, 'unrealizedPnL' AS "column", unrealizedPnL AS cell, CASE WHEN (CASE WHEN unrealizedPnL IN ('', 'None', 'nan') THEN NULL ELSE unrealizedPnL END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(unrealizedPnL, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(unrealizedPnL AS DECIMAL(18,2)) IS NOT NULL) THEN 'bad_number' END END AS reason FROM oms_lots
UNION ALL SELECT 'oms' AS feed, source_file, 'ccy' AS "column", ccy AS cell, CASE WHEN (CASE WHEN ccy IN ('', 'None', 'nan') THEN NULL ELSE ccy END) IS NULL THEN 'null' ELSE CASE WHEN length(ccy) > 3 THEN 'too_long' END END AS reason FROM oms_lots) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (SELECT 'fund' AS feed, source_file, 'fund_code' AS "column", fund_code AS cell, CASE WHEN (CASE WHEN fund_code IN ('', 'None', 'nan') THEN NULL ELSE fund_code END) IS NULL THEN 'null' ELSE CASE WHEN length(fund_code) > 20 THEN 'too_long' END END AS reason FROM fund_positions
UNION ALL SELECT 'fund' AS feed, source_file, 'isin_identifier' AS "column", isin_identifier AS cell, CASE WHEN (CASE WHEN isin_identifier IN ('', 'None', 'nan') THEN NULL ELSE isin_identifier END) IS NULL THEN 'null' ELSE CASE WHEN length(isin_identifier) > 12 THEN 'too_long' END END AS reason FROM fund_positions
UNION ALL SELECT 'fund' AS feed, source_file, 'nav_date' AS "column", nav_date AS cell, CASE WHEN (CASE WHEN nav_date IN ('', 'None', 'nan') THEN NULL ELSE nav_date END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(nav_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(nav_date AS DATE) IS NOT NULL) THEN 'bad_date' END END AS reason FROM fund_positions
UNION ALL SELECT 'fund' AS feed, source_file, 'shares_held' AS "column", shares_held AS cell, CASE WHEN (CASE WHEN shares_held IN ('', 'None', 'nan') THEN NULL ELSE shares_held END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(shares_held, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(shares_held AS DECIMAL(18,4)) IS NOT NULL) THEN 'bad_number' END END AS reason FROM fund_positions
UNION ALL SELECT 'fund' AS feed, source_file, 'nav_per_share' AS "column", nav_per_share AS cell, CASE WHEN (CASE WHEN nav_per_share IN ('', 'None', 'nan') THEN NULL ELSE nav_per_share END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(nav_per_share, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(nav_per_share AS DECIMAL(18,4)) IS NOT NULL) THEN 'bad_number' END END AS reason FROM fund_positions
UNION ALL SELECT 'fund' AS feed, source_file, 'total_nav_value' AS "column", total_nav_value AS cell, CASE WHEN (CASE WHEN total_nav_value IN ('', 'None', 'nan') THEN NULL ELSE total_nav_value END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(total_nav_value, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(total_nav_value AS DECIMAL(18,2)) IS NOT NULL) THEN 'bad_number' END END AS reason FROM fund_positions
UNION ALL SELECT 'fund' AS feed, source_file, 'book_cost' AS "column", book_cost AS cell, CASE WHEN (CASE WHEN book_cost IN ('', 'None', 'nan') THEN NULL ELSE book_cost END) IS NULL THEN 'null' ELSE CASE WHEN NOT (regexp_full_match(book_cost, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(book_cost AS DECIMAL(18,2)) IS NOT NULL) THEN 'bad_number' END END AS reason FROM fund_positions
UNION ALL SELECT 'fund' AS feed, source_file, 'currency_code' AS "column", currency_code AS cell, CASE WHEN (CASE WHEN currency_code IN ('', 'None', 'nan') THEN NULL ELSE currency_code END) IS NULL THEN 'null' ELSE CASE WHEN length(currency_code) > 3 THEN 'too_long' END END AS reason FROM fund_positions) WHERE reason IS NOT NULL
