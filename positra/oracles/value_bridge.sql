-- Independent DuckDB statement of what the value_bridge job returns.
WITH parts AS (
  SELECT position_date, source_system, market_value,
         account_ref IN (SELECT custodian_account_num FROM account_master) AND security_ref IN (SELECT cusip FROM security_master) AS known
  FROM silver
),
totals AS (
  SELECT position_date, sum(market_value) AS integrated_value,
         coalesce(sum(market_value) FILTER (source_system <> 'TOPAZ'), 0) AS other_sources,
         coalesce(sum(market_value) FILTER (source_system = 'TOPAZ' AND NOT known), 0) AS unresolved,
         coalesce(sum(market_value) FILTER (source_system = 'TOPAZ' AND known), 0) AS resolved
  FROM parts GROUP BY ALL
),
kept AS (
  SELECT a.account_id, m.security_id, s.position_date, max(s.market_value) AS kept_value
  FROM silver s JOIN account_master a ON a.custodian_account_num = s.account_ref JOIN security_master m ON m.cusip = s.security_ref
  WHERE s.source_system = 'TOPAZ'
  GROUP BY ALL
),
compared AS (
  SELECT position_date, coalesce(sum(k.kept_value), 0) AS kept_value,
         coalesce(sum(c.market_value) FILTER (k.kept_value IS NULL), 0) AS missing,
         coalesce(sum(k.kept_value) FILTER (c.market_value IS NULL), 0) AS not_in_book,
         coalesce(sum(c.market_value - k.kept_value), 0) AS difference,
         coalesce(sum(c.market_value), 0) AS true_value
  FROM kept k FULL JOIN canonical c USING (account_id, security_id, position_date)
  GROUP BY position_date
)
SELECT position_date, coalesce(t.integrated_value, 0) AS integrated_value, coalesce(t.other_sources, 0) AS other_sources,
       coalesce(t.unresolved, 0) AS unresolved, coalesce(t.resolved, 0) - coalesce(c.kept_value, 0) AS repeated, coalesce(c.missing, 0) AS missing,
       coalesce(c.not_in_book, 0) AS not_in_book, coalesce(c.difference, 0) AS difference, coalesce(c.true_value, 0) AS true_value
FROM totals t FULL JOIN compared c USING (position_date)
