SELECT LOT_ID, PORTFOLIO_ID, SECURITY_TICKER, CAST(POSITION_DATE AS DATE) AS POSITION_DATE, CAST(QUANTITY AS DECIMAL(18,4)) AS QUANTITY, CAST(UNIT_PRICE AS DECIMAL(18,4)) AS UNIT_PRICE, CAST(MARKET_VALUE AS DECIMAL(18,2)) AS MARKET_VALUE, CAST(LOT_COST_BASIS AS DECIMAL(18,2)) AS LOT_COST_BASIS, CAST(UNREALIZED_PNL AS DECIMAL(18,2)) AS UNREALIZED_PNL, CCY, source_file, landed_at
FROM oms_load_norm
WHERE LOT_ID IS NOT NULL
    AND length(LOT_ID) <= 20
    AND PORTFOLIO_ID IS NOT NULL
    AND length(PORTFOLIO_ID) <= 20
    AND SECURITY_TICKER IS NOT NULL
    AND length(SECURITY_TICKER) <= 10
    AND POSITION_DATE IS NOT NULL
    AND regexp_full_match(POSITION_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(POSITION_DATE AS DATE) IS NOT NULL
    AND QUANTITY IS NOT NULL
    AND regexp_full_match(QUANTITY, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(QUANTITY AS DECIMAL(18,4)) IS NOT NULL
    AND UNIT_PRICE IS NOT NULL
    AND regexp_full_match(UNIT_PRICE, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(UNIT_PRICE AS DECIMAL(18,4)) IS NOT NULL
    AND MARKET_VALUE IS NOT NULL
    AND regexp_full_match(MARKET_VALUE, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(MARKET_VALUE AS DECIMAL(18,2)) IS NOT NULL
    AND LOT_COST_BASIS IS NOT NULL
    AND regexp_full_match(LOT_COST_BASIS, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(LOT_COST_BASIS AS DECIMAL(18,2)) IS NOT NULL
    AND UNREALIZED_PNL IS NOT NULL
    AND regexp_full_match(UNREALIZED_PNL, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(UNREALIZED_PNL AS DECIMAL(18,2)) IS NOT NULL
    AND CCY IS NOT NULL
    AND length(CCY) <= 3
