-- Independent DuckDB statement of what the quantity_by_security job returns.
SELECT security_id, security_name, ticker, SUM(quantity) AS quantity
FROM star WHERE position_date = DATE '2024-12-31' GROUP BY 1, 2, 3 ORDER BY quantity DESC, security_id
