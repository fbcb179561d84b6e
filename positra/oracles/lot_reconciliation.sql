-- Independent DuckDB statement of what the lot_reconciliation job returns.
WITH oms AS (
  SELECT DISTINCT LOT_ID AS lot_id, POSITION_DATE AS position_date, PORTFOLIO_ID AS oms_portfolio_code,
         SECURITY_TICKER AS oms_ticker, QUANTITY AS oms_quantity, LOT_COST_BASIS AS oms_cost_basis
  FROM oms_load
),
closes AS (
  SELECT DISTINCT security_id, price_date FROM security_prices
),
held AS (
  SELECT b.lot_id, c.price_date AS position_date, b.account_id AS book_account_id,
         b.security_id AS book_security_id, a.portfolio_code AS book_portfolio_code, m.ticker AS book_ticker,
         b.remaining_quantity AS book_quantity, b.cost_basis AS book_cost_basis
  FROM book_lots b
  JOIN closes c ON c.security_id = b.security_id AND b.acquisition_date <= c.price_date
  LEFT JOIN account_master a ON a.account_id = b.account_id
  LEFT JOIN security_master m ON m.security_id = b.security_id
  WHERE c.price_date IN (SELECT position_date FROM oms)
)
SELECT COALESCE(o.lot_id, h.lot_id) AS lot_id,
       COALESCE(o.position_date, h.position_date) AS position_date,
       h.book_account_id, h.book_security_id,
       o.oms_portfolio_code, h.book_portfolio_code,
       o.oms_ticker, h.book_ticker,
       o.oms_quantity, h.book_quantity,
       CAST(o.oms_quantity - h.book_quantity AS DECIMAL(19,4)) AS quantity_gap,
       o.oms_cost_basis, h.book_cost_basis,
       CAST(o.oms_cost_basis - h.book_cost_basis AS DECIMAL(19,2)) AS cost_gap,
       CASE
         WHEN h.lot_id IS NULL THEN 'not_in_book'
         WHEN o.lot_id IS NULL THEN 'not_reported'
         WHEN o.oms_portfolio_code IS NOT DISTINCT FROM h.book_portfolio_code
          AND o.oms_ticker IS NOT DISTINCT FROM h.book_ticker
          AND o.oms_quantity IS NOT DISTINCT FROM h.book_quantity
          AND o.oms_cost_basis IS NOT DISTINCT FROM h.book_cost_basis THEN 'matched'
         ELSE 'mismatch'
       END AS status
FROM oms o
FULL OUTER JOIN held h ON o.lot_id = h.lot_id AND o.position_date = h.position_date
