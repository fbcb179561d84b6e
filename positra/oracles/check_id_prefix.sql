-- Independent DuckDB statement of what the check_id_prefix job returns.
SELECT 'prefix:' || s AS check_id, 'silver_positions' AS table_name, CAST(n AS DOUBLE) AS observed,
  0.0 AS expected, n = 0 AS passed FROM (
  SELECT 'TOPAZ' AS s, COUNT(*) FILTER (WHERE source_system = 'TOPAZ' AND NOT starts_with(record_id, 'POS-')) AS n FROM silver
  UNION ALL SELECT 'EMERALD', COUNT(*) FILTER (WHERE source_system = 'EMERALD' AND NOT starts_with(record_id, 'LT')) FROM silver
  UNION ALL SELECT 'RUBY', COUNT(*) FILTER (WHERE source_system = 'RUBY' AND NOT starts_with(record_id, 'NAV-')) FROM silver)
