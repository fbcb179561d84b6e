WITH ids AS (SELECT security_id FROM vendor_closes UNION SELECT security_id FROM security_master),
dates AS (SELECT DISTINCT price_date FROM vendor_closes),
closes AS (SELECT DISTINCT security_id, price_date, close_price FROM vendor_closes WHERE close_price IS NOT NULL),
looked_up AS (
  SELECT i.security_id, d.price_date, c.close_price,
         (SELECT max(p.price_date) FROM closes p WHERE p.security_id = i.security_id AND p.price_date < d.price_date) AS previous_date
  FROM ids i CROSS JOIN dates d LEFT JOIN closes c ON c.security_id = i.security_id AND c.price_date = d.price_date
)
SELECT l.security_id, l.price_date, CASE WHEN l.close_price IS NULL THEN 'missing' ELSE 'unchanged' END AS status,
       l.close_price, p.close_price AS previous_close, l.previous_date
FROM looked_up l LEFT JOIN closes p ON p.security_id = l.security_id AND p.price_date = l.previous_date
WHERE l.close_price IS NULL OR l.close_price = p.close_price
