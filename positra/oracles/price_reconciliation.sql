-- Independent DuckDB statement of what the price_reconciliation job returns.
WITH feed_prices AS (
  SELECT 'TOPAZ' AS source_system, 'CUSIP' AS key_type, SEC_CUSIP AS key_value, AS_OF_DT AS price_date,
         MKT_PRC AS price
  FROM custodian_load
  UNION ALL
  SELECT 'EMERALD', 'TICKER', SECURITY_TICKER, POSITION_DATE, UNIT_PRICE FROM oms_load
  UNION ALL
  SELECT 'RUBY', 'ISIN', ISIN_IDENTIFIER, NAV_DATE, NAV_PER_SHARE FROM fund_load
),
master_keys AS (
  SELECT 'CUSIP' AS key_type, cusip AS key_value, security_id FROM security_master WHERE cusip IS NOT NULL
  UNION ALL
  SELECT 'TICKER', ticker, security_id FROM security_master WHERE ticker IS NOT NULL
  UNION ALL
  SELECT 'ISIN', isin, security_id FROM security_master WHERE isin IS NOT NULL
),
per AS (
  SELECT f.source_system, k.security_id, f.price_date, COUNT(*) AS n,
         -- the sum in units of 0.0001, so the mean rounds exactly
         SUM(CAST(f.price * 10000 AS HUGEINT)) AS units,
         MIN(f.price) AS min_price, MAX(f.price) AS max_price
  FROM feed_prices f
  JOIN master_keys k ON k.key_type = f.key_type AND k.key_value = f.key_value
  WHERE f.price IS NOT NULL
  GROUP BY f.source_system, k.security_id, f.price_date
),
closes AS (
  SELECT security_id, price_date, MIN(close_price) AS close_price FROM security_prices GROUP BY security_id, price_date
),
gaps AS (
  SELECT p.*, c.close_price,
         CAST(c.close_price AS DOUBLE) AS close_d,
         CAST(p.units AS DOUBLE) / p.n / 10000 AS mean_d
  FROM per p
  LEFT JOIN closes c ON c.security_id = p.security_id AND c.price_date = p.price_date
)
SELECT source_system, security_id, price_date, n AS rows,
       -- half away from zero at four places
       CAST(sign(units) * ((2 * abs(units) + n) // (2 * n)) AS DECIMAL(38,0)) / 10000 AS avg_price,
       min_price, max_price, close_price,
       ROUND((mean_d - close_d) * 10000 / NULLIF(close_d, 0), 4) AS avg_gap_bps,
       ROUND(greatest(abs((CAST(min_price AS DOUBLE) - close_d) * 10000 / NULLIF(close_d, 0)),
                      abs((CAST(max_price AS DOUBLE) - close_d) * 10000 / NULLIF(close_d, 0))), 4) AS max_abs_gap_bps
FROM gaps
