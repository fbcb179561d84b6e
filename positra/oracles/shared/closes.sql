SELECT DISTINCT security_id, price_date, close_price FROM security_prices
