-- Independent DuckDB statement of what the source_reconciliation job returns.
WITH oms AS (SELECT account_id, acquisition_date AS position_date, SUM(CAST(SUM_V AS DECIMAL(18,2))) AS v FROM
   (SELECT account_id, security_id, acquisition_date, currency, SUM(ROUND(remaining_quantity * acquisition_price, 2)) AS SUM_V FROM gold_lots GROUP BY 1,2,3,4) GROUP BY 1, 2),
cus AS (SELECT account_id, position_date, SUM(market_value) AS v FROM gold GROUP BY 1, 2),
fnd AS (SELECT account_id, position_date, SUM(market_value) AS v FROM gold_fund GROUP BY 1, 2),
k AS (SELECT account_id, position_date FROM cus UNION SELECT account_id, position_date FROM oms UNION SELECT account_id, position_date FROM fnd)
SELECT k.account_id, k.position_date, cus.v AS custodian_value, oms.v AS oms_value, fnd.v AS fund_value,
  oms.v - cus.v AS oms_gap, fnd.v - cus.v AS fund_gap
FROM k LEFT JOIN cus USING (account_id, position_date) LEFT JOIN oms USING (account_id, position_date) LEFT JOIN fnd USING (account_id, position_date)
