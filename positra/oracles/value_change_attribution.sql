-- Independent DuckDB statement of what the value_change_attribution job returns.
WITH closes AS (SELECT DISTINCT security_id, price_date, close_price FROM security_prices),
held AS (
  SELECT l.account_id, l.security_id, c.price_date AS d, SUM(l.remaining_quantity) AS q, MIN(c.close_price) AS p
  FROM book_lots l JOIN closes c ON c.security_id = l.security_id AND l.acquisition_date <= c.price_date GROUP BY 1, 2, 3
),
valued AS (SELECT *, CAST(ROUND(CAST(q AS DECIMAL(19,4)) * p, 2) AS DECIMAL(18,2)) AS v FROM held),
steps AS (
  SELECT d, before FROM (SELECT price_date AS d, LAG(price_date) OVER (ORDER BY price_date) AS before
                         FROM (SELECT DISTINCT price_date FROM closes)) WHERE before IS NOT NULL
),
later AS (SELECT v.*, s.d AS at FROM valued v JOIN steps s ON v.d = s.d),
earlier AS (SELECT v.*, s.d AS at FROM valued v JOIN steps s ON v.d = s.before),
pairs AS (
  SELECT COALESCE(a.account_id, b.account_id) AS account_id, COALESCE(a.at, b.at) AS position_date, b.v AS v0, a.v AS v1,
         ROUND(CAST(a.q - b.q AS DECIMAL(19,4)) * a.p, 2) AS traded
  FROM later a FULL JOIN earlier b ON a.account_id = b.account_id AND a.security_id = b.security_id AND a.at = b.at
)
SELECT account_id, position_date, COALESCE(SUM(v0), 0), COALESCE(SUM(v1), 0), COALESCE(SUM(v1) FILTER (v0 IS NULL), 0),
       COALESCE(SUM(v0) FILTER (v1 IS NULL), 0), COALESCE(SUM(traded), 0),
       COALESCE(SUM(v1 - v0) FILTER (v0 IS NOT NULL AND v1 IS NOT NULL), 0) - COALESCE(SUM(traded), 0)
FROM pairs GROUP BY 1, 2
