SELECT FUND_CODE, ISIN_IDENTIFIER, CAST(NAV_DATE AS DATE) AS NAV_DATE, CAST(SHARES_HELD AS DECIMAL(18,4)) AS SHARES_HELD, CAST(NAV_PER_SHARE AS DECIMAL(18,4)) AS NAV_PER_SHARE, CAST(TOTAL_NAV_VALUE AS DECIMAL(18,2)) AS TOTAL_NAV_VALUE, CAST(BOOK_COST AS DECIMAL(18,2)) AS BOOK_COST, CURRENCY_CODE, source_file, landed_at
FROM fund_load_norm
WHERE FUND_CODE IS NOT NULL
    AND length(FUND_CODE) <= 20
    AND ISIN_IDENTIFIER IS NOT NULL
    AND length(ISIN_IDENTIFIER) <= 12
    AND NAV_DATE IS NOT NULL
    AND regexp_full_match(NAV_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(NAV_DATE AS DATE) IS NOT NULL
    AND SHARES_HELD IS NOT NULL
    AND regexp_full_match(SHARES_HELD, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(SHARES_HELD AS DECIMAL(18,4)) IS NOT NULL
    AND NAV_PER_SHARE IS NOT NULL
    AND regexp_full_match(NAV_PER_SHARE, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(NAV_PER_SHARE AS DECIMAL(18,4)) IS NOT NULL
    AND TOTAL_NAV_VALUE IS NOT NULL
    AND regexp_full_match(TOTAL_NAV_VALUE, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(TOTAL_NAV_VALUE AS DECIMAL(18,2)) IS NOT NULL
    AND BOOK_COST IS NOT NULL
    AND regexp_full_match(BOOK_COST, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(BOOK_COST AS DECIMAL(18,2)) IS NOT NULL
    AND CURRENCY_CODE IS NOT NULL
    AND length(CURRENCY_CODE) <= 3
