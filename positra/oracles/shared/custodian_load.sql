SELECT ACCT_NUM, SEC_CUSIP, CAST(AS_OF_DT AS DATE) AS AS_OF_DT, CAST(UNITS AS DECIMAL(18,4)) AS UNITS, CAST(MKT_PRC AS DECIMAL(18,4)) AS MKT_PRC, CAST(MKT_VAL AS DECIMAL(18,2)) AS MKT_VAL, CAST(COST_BASIS AS DECIMAL(18,2)) AS COST_BASIS, CAST(UNRLZD_GL AS DECIMAL(18,2)) AS UNRLZD_GL, CCY, source_file, landed_at
FROM custodian_load_norm
WHERE ACCT_NUM IS NOT NULL
    AND length(ACCT_NUM) <= 20
    AND SEC_CUSIP IS NOT NULL
    AND length(SEC_CUSIP) <= 9
    AND AS_OF_DT IS NOT NULL
    AND regexp_full_match(AS_OF_DT, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(AS_OF_DT AS DATE) IS NOT NULL
    AND UNITS IS NOT NULL
    AND regexp_full_match(UNITS, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(UNITS AS DECIMAL(18,4)) IS NOT NULL
    AND MKT_PRC IS NOT NULL
    AND regexp_full_match(MKT_PRC, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(MKT_PRC AS DECIMAL(18,4)) IS NOT NULL
    AND MKT_VAL IS NOT NULL
    AND regexp_full_match(MKT_VAL, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(MKT_VAL AS DECIMAL(18,2)) IS NOT NULL
    AND COST_BASIS IS NOT NULL
    AND regexp_full_match(COST_BASIS, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(COST_BASIS AS DECIMAL(18,2)) IS NOT NULL
    AND UNRLZD_GL IS NOT NULL
    AND regexp_full_match(UNRLZD_GL, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(UNRLZD_GL AS DECIMAL(18,2)) IS NOT NULL
    AND CCY IS NOT NULL
    AND length(CCY) <= 3
