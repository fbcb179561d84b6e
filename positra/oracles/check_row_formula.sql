-- Independent DuckDB statement of what the check_row_formula job returns.
SELECT 'formula:custodian' AS check_id, 'custodian_positions' AS table_name,
  CAST(COUNT(*) FILTER (WHERE abs(MKT_VAL - UNITS * MKT_PRC) > 0.02) AS DOUBLE) AS observed, 0.0 AS expected,
  COUNT(*) FILTER (WHERE abs(MKT_VAL - UNITS * MKT_PRC) > 0.02) = 0 AS passed FROM custodian_load
UNION ALL SELECT 'formula:oms', 'oms_lots', CAST(COUNT(*) FILTER (WHERE abs(MARKET_VALUE - QUANTITY * UNIT_PRICE) > 0.02) AS DOUBLE), 0.0,
  COUNT(*) FILTER (WHERE abs(MARKET_VALUE - QUANTITY * UNIT_PRICE) > 0.02) = 0 FROM oms_load
UNION ALL SELECT 'formula:fund', 'fund_positions', CAST(COUNT(*) FILTER (WHERE abs(TOTAL_NAV_VALUE - SHARES_HELD * NAV_PER_SHARE) > 0.02) AS DOUBLE), 0.0,
  COUNT(*) FILTER (WHERE abs(TOTAL_NAV_VALUE - SHARES_HELD * NAV_PER_SHARE) > 0.02) = 0 FROM fund_load
