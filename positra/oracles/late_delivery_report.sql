-- Independent DuckDB statement of what the late_delivery_report job returns.
WITH allrows AS (SELECT 'custodian' AS feed, source_file, landed_at FROM custodian_positions UNION ALL SELECT 'oms' AS feed, source_file, landed_at FROM oms_lots UNION ALL SELECT 'fund' AS feed, source_file, landed_at FROM fund_positions),
files AS (SELECT feed, source_file, COUNT(*) AS rows, MIN(landed_at) AS first_landed,
  TRY_CAST(split_part(source_file, '/', 2) AS DATE) AS snapshot_date FROM allrows GROUP BY 1, 2)
SELECT feed, source_file, snapshot_date, first_landed, rows,
  CAST(date_diff('day', snapshot_date, CAST(timezone('UTC', first_landed) AS DATE)) - 1 AS INTEGER) AS days_late,
  ends_with(source_file, '_resend.csv') AS resend
FROM files
WHERE date_diff('day', snapshot_date, CAST(timezone('UTC', first_landed) AS DATE)) - 1 > 3 OR ends_with(source_file, '_resend.csv')
