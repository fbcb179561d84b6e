SELECT l.account_id, l.security_id, c.price_date AS position_date, SUM(l.remaining_quantity) AS raw_quantity,
       MIN(c.close_price) AS close_price, SUM(l.cost_basis) AS cost_sum
FROM book_lots l JOIN closes c ON c.security_id = l.security_id AND l.acquisition_date <= c.price_date
GROUP BY 1, 2, 3
