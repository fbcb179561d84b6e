SELECT 'POS-' || ACCT_NUM || '-' || SEC_CUSIP AS record_id, 'TOPAZ' AS source_system, ACCT_NUM AS account_ref,
       SEC_CUSIP AS security_ref, 'CUSIP' AS security_ref_type, AS_OF_DT AS position_date, UNITS AS quantity,
       MKT_PRC AS price, MKT_VAL AS market_value, COST_BASIS AS cost_basis, UNRLZD_GL AS unrealized_gl,
       CCY AS currency, TIMESTAMP '2025-01-02 06:00:00' AS etl_loaded_at
FROM custodian_load
UNION ALL
SELECT LOT_ID, 'EMERALD', PORTFOLIO_ID, SECURITY_TICKER, 'TICKER', POSITION_DATE, QUANTITY, UNIT_PRICE,
       MARKET_VALUE, LOT_COST_BASIS, UNREALIZED_PNL, CCY, TIMESTAMP '2025-01-02 08:00:00'
FROM oms_load
UNION ALL
SELECT 'NAV-' || FUND_CODE || '-' || ISIN_IDENTIFIER, 'RUBY', FUND_CODE, ISIN_IDENTIFIER, 'ISIN', NAV_DATE,
       SHARES_HELD, NAV_PER_SHARE, TOTAL_NAV_VALUE, BOOK_COST, CAST(NULL AS DECIMAL(18,2)), CURRENCY_CODE,
       TIMESTAMP '2025-01-02 10:00:00'
FROM fund_load
