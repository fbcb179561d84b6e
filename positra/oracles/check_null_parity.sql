-- Independent DuckDB statement of what the check_null_parity job returns.
SELECT 'parity:security_master_id=asset_class' AS check_id, 'silver_positions' AS table_name,
  CAST(COUNT(*) FILTER (WHERE security_master_id IS NULL) AS DOUBLE) AS observed,
  CAST(COUNT(*) FILTER (WHERE asset_class IS NULL) AS DOUBLE) AS expected,
  COUNT(*) FILTER (WHERE security_master_id IS NULL) = COUNT(*) FILTER (WHERE asset_class IS NULL) AS passed FROM silver
