-- Independent DuckDB statement of what the close_price_build job returns.
WITH ids AS (SELECT security_id FROM vendor_closes UNION SELECT security_id FROM security_master),
snapshots AS (SELECT DISTINCT price_date FROM vendor_closes),
looked_up AS (
  SELECT i.security_id, s.price_date, v.close_price,
         last_value(v.close_price IGNORE NULLS) OVER (PARTITION BY i.security_id ORDER BY s.price_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_close
  FROM ids i CROSS JOIN snapshots s
  LEFT JOIN vendor_closes v ON v.security_id = i.security_id AND v.price_date = s.price_date
),
usual AS (
  SELECT SEC_CUSIP, AS_OF_DT, MKT_PRC
  FROM (SELECT SEC_CUSIP, AS_OF_DT, MKT_PRC, count(*) AS n FROM custodian_load GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY SEC_CUSIP, AS_OF_DT ORDER BY n DESC, MKT_PRC DESC) = 1
),
chosen AS (
  SELECT l.security_id, l.price_date,
         CASE WHEN l.close_price IS NULL OR l.close_price = l.previous_close THEN coalesce(u.MKT_PRC, l.close_price) ELSE l.close_price END AS price,
         CASE WHEN (l.close_price IS NULL OR l.close_price = l.previous_close) AND u.MKT_PRC IS NOT NULL THEN 'custodian'
              WHEN l.close_price IS NOT NULL THEN 'vendor' END AS origin
  FROM looked_up l
  LEFT JOIN security_master m USING (security_id)
  LEFT JOIN usual u ON u.SEC_CUSIP = m.cusip AND u.AS_OF_DT = l.price_date
),
carried AS (
  SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY security_id ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled FROM chosen
)
SELECT security_id, price_date, filled AS close_price, coalesce(origin, CASE WHEN filled IS NULL THEN 'none' ELSE 'carried' END) AS origin
FROM carried
