-- Independent DuckDB statement of what the landed_feed_load job returns.
WITH landed AS (
  SELECT 'custodian' AS feed, source_file, count(*) AS n FROM custodian_positions GROUP BY ALL
  UNION ALL SELECT 'oms', source_file, count(*) FROM oms_lots GROUP BY ALL
  UNION ALL SELECT 'fund', source_file, count(*) FROM fund_positions GROUP BY ALL
),
valid AS (
  SELECT 'custodian' AS feed, source_file, count(*) AS n, sum(UNITS) AS quantity, sum(MKT_VAL) AS market_value FROM custodian_load GROUP BY ALL
  UNION ALL SELECT 'oms', source_file, count(*), sum(QUANTITY), sum(MARKET_VALUE) FROM oms_load GROUP BY ALL
  UNION ALL SELECT 'fund', source_file, count(*), sum(SHARES_HELD), sum(TOTAL_NAV_VALUE) FROM fund_load GROUP BY ALL
)
SELECT l.feed, l.source_file, l.n AS rows_landed, coalesce(v.n, 0) AS rows_loaded, v.quantity, v.market_value
FROM landed l LEFT JOIN valid v USING (feed, source_file)
