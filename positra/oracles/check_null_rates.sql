-- Independent DuckDB statement of what the check_null_rates job returns.
SELECT check_id, table_name, observed, expected, abs(observed - expected) <= 0.05 + 1e-12 AS passed FROM (
SELECT 'null:TOPAZ.security_master_id' AS check_id, 'silver_positions' AS table_name,
  COALESCE(CAST(COUNT(*) FILTER (WHERE source_system = 'TOPAZ' AND security_master_id IS NULL) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE source_system = 'TOPAZ'), 0), 0.0) AS observed,
  0.15 AS expected FROM silver
UNION ALL SELECT 'null:TOPAZ.asset_class' AS check_id, 'silver_positions' AS table_name,
  COALESCE(CAST(COUNT(*) FILTER (WHERE source_system = 'TOPAZ' AND asset_class IS NULL) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE source_system = 'TOPAZ'), 0), 0.0) AS observed,
  0.15 AS expected FROM silver
UNION ALL SELECT 'null:TOPAZ.unrealized_gl' AS check_id, 'silver_positions' AS table_name,
  COALESCE(CAST(COUNT(*) FILTER (WHERE source_system = 'TOPAZ' AND unrealized_gl IS NULL) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE source_system = 'TOPAZ'), 0), 0.0) AS observed,
  0.0 AS expected FROM silver
UNION ALL SELECT 'null:EMERALD.security_master_id' AS check_id, 'silver_positions' AS table_name,
  COALESCE(CAST(COUNT(*) FILTER (WHERE source_system = 'EMERALD' AND security_master_id IS NULL) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE source_system = 'EMERALD'), 0), 0.0) AS observed,
  0.15 AS expected FROM silver
UNION ALL SELECT 'null:EMERALD.asset_class' AS check_id, 'silver_positions' AS table_name,
  COALESCE(CAST(COUNT(*) FILTER (WHERE source_system = 'EMERALD' AND asset_class IS NULL) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE source_system = 'EMERALD'), 0), 0.0) AS observed,
  0.15 AS expected FROM silver
UNION ALL SELECT 'null:EMERALD.unrealized_gl' AS check_id, 'silver_positions' AS table_name,
  COALESCE(CAST(COUNT(*) FILTER (WHERE source_system = 'EMERALD' AND unrealized_gl IS NULL) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE source_system = 'EMERALD'), 0), 0.0) AS observed,
  0.0 AS expected FROM silver
UNION ALL SELECT 'null:RUBY.security_master_id' AS check_id, 'silver_positions' AS table_name,
  COALESCE(CAST(COUNT(*) FILTER (WHERE source_system = 'RUBY' AND security_master_id IS NULL) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE source_system = 'RUBY'), 0), 0.0) AS observed,
  0.15 AS expected FROM silver
UNION ALL SELECT 'null:RUBY.asset_class' AS check_id, 'silver_positions' AS table_name,
  COALESCE(CAST(COUNT(*) FILTER (WHERE source_system = 'RUBY' AND asset_class IS NULL) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE source_system = 'RUBY'), 0), 0.0) AS observed,
  0.15 AS expected FROM silver
UNION ALL SELECT 'null:RUBY.unrealized_gl' AS check_id, 'silver_positions' AS table_name,
  COALESCE(CAST(COUNT(*) FILTER (WHERE source_system = 'RUBY' AND unrealized_gl IS NULL) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE source_system = 'RUBY'), 0), 0.0) AS observed,
  1.0 AS expected FROM silver)
