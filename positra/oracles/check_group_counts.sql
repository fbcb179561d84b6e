-- Independent DuckDB statement of what the check_group_counts job returns.
WITH fan AS (
  SELECT u.source_system, u.security_ref_type, u.security_ref,
    GREATEST(1, (SELECT COUNT(*) FROM security_stub s WHERE (u.security_ref_type = 'CUSIP' AND s.cusip = u.security_ref)
      OR (u.security_ref_type = 'TICKER' AND s.ticker = u.security_ref) OR (u.security_ref_type = 'ISIN' AND s.isin = u.security_ref))) AS w
  FROM unioned u
)
SELECT 'group:' || s.src AS check_id, 'silver_positions' AS table_name,
  CAST((SELECT COUNT(*) FROM silver WHERE source_system = s.src) AS DOUBLE) AS observed,
  CAST((SELECT COALESCE(SUM(w), 0) FROM fan WHERE source_system = s.src) AS DOUBLE) AS expected,
  (SELECT COUNT(*) FROM silver WHERE source_system = s.src) = (SELECT COALESCE(SUM(w), 0) FROM fan WHERE source_system = s.src) AS passed
FROM (VALUES ('TOPAZ'), ('EMERALD'), ('RUBY')) s(src)
