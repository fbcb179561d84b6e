-- Independent DuckDB statement of what the dim_account job returns.
SELECT account_id, account_name, account_type, base_currency, custodian_account_num, portfolio_code, fund_code, is_active FROM account_master
