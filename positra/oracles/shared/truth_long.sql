SELECT 'Q01' AS question_id, (SELECT CAST(SUM(market_value) AS DOUBLE) FROM day WHERE account_id = 'ACC-0000007') AS ground_truth
UNION ALL SELECT 'Q02', (SELECT CAST(qty AS DOUBLE) FROM q02)
UNION ALL SELECT 'Q03', (SELECT CAST(SUM(market_value) AS DOUBLE) FROM day)
UNION ALL SELECT 'Q04', (SELECT CAST(SUM(unrealized_gain_loss) AS DOUBLE) FROM day WHERE unrealized_gain_loss < -10000)
UNION ALL SELECT 'Q05', (SELECT CAST(SUM(quantity) AS DOUBLE) FROM day WHERE asset_class = 'Fixed Income')
UNION ALL SELECT 'Q06', (SELECT CAST(COUNT(*) AS DOUBLE) FROM day)
UNION ALL SELECT 'Q07', (SELECT CAST(SUM(market_value) AS DOUBLE) FROM day WHERE asset_class = 'Fixed Income')
UNION ALL SELECT 'Q08', (SELECT CAST(SUM(unrealized_gain_loss) AS DOUBLE) FROM day WHERE asset_class = 'Equity')
UNION ALL SELECT 'Q09', (SELECT CASE WHEN SUM(market_value) = 0 THEN NULL ELSE
      100.0 * CAST(SUM(CASE WHEN asset_class = 'Fixed Income' THEN market_value END) AS DOUBLE) / CAST(SUM(market_value) AS DOUBLE) END FROM day)
UNION ALL SELECT 'Q10', (SELECT CAST(COUNT(*) AS DOUBLE) FROM day WHERE unrealized_gain_loss < -10000)
UNION ALL SELECT 'Q11', (SELECT CAST(SUM(cost_basis) AS DOUBLE) FROM day WHERE asset_class = 'Fixed Income')
UNION ALL SELECT 'Q12', (SELECT CAST(COUNT(*) AS DOUBLE) FROM day WHERE account_id = 'ACC-0000007')
