-- Independent DuckDB statement of what the feed_redelivery_dedup job returns.
SELECT 'custodian' AS feed, md5(concat_ws('|', ACCT_NUM, SEC_CUSIP, AS_OF_DT, UNITS, MKT_PRC, MKT_VAL, COST_BASIS, UNRLZD_GL, CCY)) AS row_hash, COUNT(*) AS copies, MIN(landed_at) AS first_landed
  FROM custodian_positions r WHERE EXISTS (SELECT 1) AND ((CASE WHEN ACCT_NUM IN ('', 'None', 'nan') THEN NULL ELSE ACCT_NUM END) IS NOT NULL AND length(ACCT_NUM) <= 20 AND (CASE WHEN SEC_CUSIP IN ('', 'None', 'nan') THEN NULL ELSE SEC_CUSIP END) IS NOT NULL AND length(SEC_CUSIP) <= 9 AND (CASE WHEN AS_OF_DT IN ('', 'None', 'nan') THEN NULL ELSE AS_OF_DT END) IS NOT NULL AND regexp_full_match(AS_OF_DT, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(AS_OF_DT AS DATE) IS NOT NULL AND (CASE WHEN UNITS IN ('', 'None', 'nan') THEN NULL ELSE UNITS END) IS NOT NULL AND regexp_full_match(UNITS, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(UNITS AS DECIMAL(18,4)) IS NOT NULL AND (CASE WHEN MKT_PRC IN ('', 'None', 'nan') THEN NULL ELSE MKT_PRC END) IS NOT NULL AND regexp_full_match(MKT_PRC, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(MKT_PRC AS DECIMAL(18,4)) IS NOT NULL AND (CASE WHEN MKT_VAL IN ('', 'None', 'nan') THEN NULL ELSE MKT_VAL END) IS NOT NULL AND regexp_full_match(MKT_VAL, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(MKT_VAL AS DECIMAL(18,2)) IS NOT NULL AND (CASE WHEN COST_BASIS IN ('', 'None', 'nan') THEN NULL ELSE COST_BASIS END) IS NOT NULL AND regexp_full_match(COST_BASIS, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(COST_BASIS AS DECIMAL(18,2)) IS NOT NULL AND (CASE WHEN UNRLZD_GL IN ('', 'None', 'nan') THEN NULL ELSE UNRLZD_GL END) IS NOT NULL AND regexp_full_match(UNRLZD_GL, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(UNRLZD_GL AS DECIMAL(18,2)) IS NOT NULL AND (CASE WHEN CCY IN ('', 'None', 'nan') THEN NULL ELSE CCY END) IS NOT NULL AND length(CCY) <= 3)
  GROUP BY ACCT_NUM, SEC_CUSIP, AS_OF_DT, UNITS, MKT_PRC, MKT_VAL, COST_BASIS, UNRLZD_GL, CCY
UNION ALL
SELECT 'oms' AS feed, md5(concat_ws('|', lotId, portfolioId, securityTicker, positionDate, quantity, unitPrice, marketValue, lotCostBasis, unrealizedPnL, ccy)) AS row_hash, COUNT(*) AS copies, MIN(landed_at) AS first_landed
  FROM oms_lots r WHERE EXISTS (SELECT 1) AND ((CASE WHEN lotId IN ('', 'None', 'nan') THEN NULL ELSE lotId END) IS NOT NULL AND length(lotId) <= 20 AND (CASE WHEN portfolioId IN ('', 'None', 'nan') THEN NULL ELSE portfolioId END) IS NOT NULL AND length(portfolioId) <= 20 AND (CASE WHEN securityTicker IN ('', 'None', 'nan') THEN NULL ELSE securityTicker END) IS NOT NULL AND length(securityTicker) <= 10 AND (CASE WHEN positionDate IN ('', 'None', 'nan') THEN NULL ELSE positionDate END) IS NOT NULL AND regexp_full_match(positionDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(positionDate AS DATE) IS NOT NULL AND (CASE WHEN quantity IN ('', 'None', 'nan') THEN NULL ELSE quantity END) IS NOT NULL AND regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(quantity AS DECIMAL(18,4)) IS NOT NULL AND (CASE WHEN unitPrice IN ('', 'None', 'nan') THEN NULL ELSE unitPrice END) IS NOT NULL AND regexp_full_match(unitPrice, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(unitPrice AS DECIMAL(18,4)) IS NOT NULL AND (CASE WHEN marketValue IN ('', 'None', 'nan') THEN NULL ELSE marketValue END) IS NOT NULL AND regexp_full_match(marketValue, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(marketValue AS DECIMAL(18,2)) IS NOT NULL AND (CASE WHEN lotCostBasis IN ('', 'None', 'nan') THEN NULL ELSE lotCostBasis END) IS NOT NULL AND regexp_full_match(lotCostBasis, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(lotCostBasis AS DECIMAL(18,2)) IS NOT NULL AND (CASE WHEN unrealizedPnL IN ('', 'None', 'nan') THEN NULL ELSE unrealizedPnL END) IS NOT NULL AND regexp_full_match(unrealizedPnL, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(unrealizedPnL AS DECIMAL(18,2)) IS NOT NULL AND (CASE WHEN ccy IN ('', 'None', 'nan') THEN NULL ELSE ccy END) IS NOT NULL AND length(ccy) <= 3)
  GROUP BY lotId, portfolioId, securityTicker, positionDate, quantity, unitPrice, marketValue, lotCostBasis, unrealizedPnL, ccy
UNION ALL
SELECT 'fund' AS feed, md5(concat_ws('|', fund_code, isin_identifier, nav_date, shares_held, nav_per_share, total_nav_value, book_cost, currency_code)) AS row_hash, COUNT(*) AS copies, MIN(landed_at) AS first_landed
  FROM fund_positions r WHERE EXISTS (SELECT 1) AND ((CASE WHEN fund_code IN ('', 'None', 'nan') THEN NULL ELSE fund_code END) IS NOT NULL AND length(fund_code) <= 20 AND (CASE WHEN isin_identifier IN ('', 'None', 'nan') THEN NULL ELSE isin_identifier END) IS NOT NULL AND length(isin_identifier) <= 12 AND (CASE WHEN nav_date IN ('', 'None', 'nan') THEN NULL ELSE nav_date END) IS NOT NULL AND regexp_full_match(nav_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(nav_date AS DATE) IS NOT NULL AND (CASE WHEN shares_held IN ('', 'None', 'nan') THEN NULL ELSE shares_held END) IS NOT NULL AND regexp_full_match(shares_held, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(shares_held AS DECIMAL(18,4)) IS NOT NULL AND (CASE WHEN nav_per_share IN ('', 'None', 'nan') THEN NULL ELSE nav_per_share END) IS NOT NULL AND regexp_full_match(nav_per_share, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(nav_per_share AS DECIMAL(18,4)) IS NOT NULL AND (CASE WHEN total_nav_value IN ('', 'None', 'nan') THEN NULL ELSE total_nav_value END) IS NOT NULL AND regexp_full_match(total_nav_value, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(total_nav_value AS DECIMAL(18,2)) IS NOT NULL AND (CASE WHEN book_cost IN ('', 'None', 'nan') THEN NULL ELSE book_cost END) IS NOT NULL AND regexp_full_match(book_cost, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(book_cost AS DECIMAL(18,2)) IS NOT NULL AND (CASE WHEN currency_code IN ('', 'None', 'nan') THEN NULL ELSE currency_code END) IS NOT NULL AND length(currency_code) <= 3)
  GROUP BY fund_code, isin_identifier, nav_date, shares_held, nav_per_share, total_nav_value, book_cost, currency_code
