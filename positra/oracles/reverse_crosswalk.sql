-- Independent DuckDB statement of what the reverse_crosswalk job returns.
SELECT p.account_id, p.security_id, a.custodian_account_num, a.portfolio_code, a.fund_code, s.cusip, s.ticker, s.isin
FROM (SELECT DISTINCT account_id, security_id FROM book_lots) p
LEFT JOIN account_master a ON a.account_id = p.account_id LEFT JOIN security_master s ON s.security_id = p.security_id
