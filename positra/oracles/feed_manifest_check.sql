-- Independent DuckDB statement of what the feed_manifest_check job returns.
WITH allrows AS (SELECT 'custodian' AS feed, source_file, landed_at FROM custodian_positions UNION ALL SELECT 'oms' AS feed, source_file, landed_at FROM oms_lots UNION ALL SELECT 'fund' AS feed, source_file, landed_at FROM fund_positions),
files AS (SELECT feed, source_file, COUNT(*) AS rows, MIN(landed_at) AS first_landed,
  TRY_CAST(split_part(source_file, '/', 2) AS DATE) AS snapshot_date FROM allrows GROUP BY 1, 2),
dates AS (SELECT DISTINCT snapshot_date FROM files),
fs AS (SELECT * FROM (VALUES ('custodian'), ('oms'), ('fund')) f(feed))
SELECT fs.feed, d.snapshot_date, COUNT(f.source_file) AS files, COALESCE(SUM(f.rows), 0) AS rows, COUNT(f.source_file) > 0 AS landed
FROM fs CROSS JOIN dates d LEFT JOIN files f ON f.feed = fs.feed AND f.snapshot_date IS NOT DISTINCT FROM d.snapshot_date
GROUP BY 1, 2
