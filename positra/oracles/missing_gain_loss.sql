-- Independent DuckDB statement of what the missing_gain_loss job returns.
SELECT 'Ruby positions with NULL unrealized G/L' AS label,
  CAST(COUNT(*) FILTER (WHERE source_system = 'RUBY' AND unrealized_gl IS NULL) AS VARCHAR) AS count FROM silver
