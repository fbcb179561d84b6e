-- Independent DuckDB statement of what the load_profile job returns.
SELECT * FROM (
  SELECT 'null_asset_class' AS metric, COUNT(*) FILTER (WHERE asset_class IS NULL) AS value FROM silver
  UNION ALL SELECT 'ruby_null_gl', COUNT(*) FILTER (WHERE source_system = 'RUBY' AND unrealized_gl IS NULL) FROM silver
  UNION ALL SELECT 'total_rows', COUNT(*) FROM silver
  UNION ALL SELECT 'unmastered', COUNT(*) FILTER (WHERE security_master_id IS NULL) FROM silver
) ORDER BY metric
