SELECT
  CASE WHEN lotId IN ('', 'None', 'nan') THEN NULL ELSE lotId END AS LOT_ID,
  CASE WHEN portfolioId IN ('', 'None', 'nan') THEN NULL ELSE portfolioId END AS PORTFOLIO_ID,
  CASE WHEN securityTicker IN ('', 'None', 'nan') THEN NULL ELSE securityTicker END AS SECURITY_TICKER,
  CASE WHEN positionDate IN ('', 'None', 'nan') THEN NULL ELSE positionDate END AS POSITION_DATE,
  CASE WHEN quantity IN ('', 'None', 'nan') THEN NULL ELSE quantity END AS QUANTITY,
  CASE WHEN unitPrice IN ('', 'None', 'nan') THEN NULL ELSE unitPrice END AS UNIT_PRICE,
  CASE WHEN marketValue IN ('', 'None', 'nan') THEN NULL ELSE marketValue END AS MARKET_VALUE,
  CASE WHEN lotCostBasis IN ('', 'None', 'nan') THEN NULL ELSE lotCostBasis END AS LOT_COST_BASIS,
  CASE WHEN unrealizedPnL IN ('', 'None', 'nan') THEN NULL ELSE unrealizedPnL END AS UNREALIZED_PNL,
  CASE WHEN ccy IN ('', 'None', 'nan') THEN NULL ELSE ccy END AS CCY,
  source_file, landed_at
FROM oms_lots
