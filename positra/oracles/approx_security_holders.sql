-- Independent DuckDB statement of what the approx_security_holders job returns.
SELECT security_id, position_date, COUNT(DISTINCT account_id) AS holders FROM (
  SELECT security_id, position_date, account_id FROM gold
  UNION ALL SELECT security_id, acquisition_date, account_id FROM gold_lots
  UNION ALL SELECT security_id, position_date, account_id FROM gold_fund) GROUP BY 1, 2
