SELECT
  CASE WHEN ACCT_NUM IN ('', 'None', 'nan') THEN NULL ELSE ACCT_NUM END AS ACCT_NUM,
  CASE WHEN SEC_CUSIP IN ('', 'None', 'nan') THEN NULL ELSE SEC_CUSIP END AS SEC_CUSIP,
  CASE WHEN AS_OF_DT IN ('', 'None', 'nan') THEN NULL ELSE AS_OF_DT END AS AS_OF_DT,
  CASE WHEN UNITS IN ('', 'None', 'nan') THEN NULL ELSE UNITS END AS UNITS,
  CASE WHEN MKT_PRC IN ('', 'None', 'nan') THEN NULL ELSE MKT_PRC END AS MKT_PRC,
  CASE WHEN MKT_VAL IN ('', 'None', 'nan') THEN NULL ELSE MKT_VAL END AS MKT_VAL,
  CASE WHEN COST_BASIS IN ('', 'None', 'nan') THEN NULL ELSE COST_BASIS END AS COST_BASIS,
  CASE WHEN UNRLZD_GL IN ('', 'None', 'nan') THEN NULL ELSE UNRLZD_GL END AS UNRLZD_GL,
  CASE WHEN CCY IN ('', 'None', 'nan') THEN NULL ELSE CCY END AS CCY,
  source_file, landed_at
FROM custodian_positions
