SELECT
  CASE WHEN fund_code IN ('', 'None', 'nan') THEN NULL ELSE fund_code END AS FUND_CODE,
  CASE WHEN isin_identifier IN ('', 'None', 'nan') THEN NULL ELSE isin_identifier END AS ISIN_IDENTIFIER,
  CASE WHEN nav_date IN ('', 'None', 'nan') THEN NULL ELSE nav_date END AS NAV_DATE,
  CASE WHEN shares_held IN ('', 'None', 'nan') THEN NULL ELSE shares_held END AS SHARES_HELD,
  CASE WHEN nav_per_share IN ('', 'None', 'nan') THEN NULL ELSE nav_per_share END AS NAV_PER_SHARE,
  CASE WHEN total_nav_value IN ('', 'None', 'nan') THEN NULL ELSE total_nav_value END AS TOTAL_NAV_VALUE,
  CASE WHEN book_cost IN ('', 'None', 'nan') THEN NULL ELSE book_cost END AS BOOK_COST,
  CASE WHEN currency_code IN ('', 'None', 'nan') THEN NULL ELSE currency_code END AS CURRENCY_CODE,
  source_file, landed_at
FROM fund_positions
