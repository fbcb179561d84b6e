SELECT g.*, a.account_name, s.security_name, s.ticker, s.asset_class
FROM gold g JOIN account_master a ON a.account_id = g.account_id JOIN security_master s ON s.security_id = g.security_id
