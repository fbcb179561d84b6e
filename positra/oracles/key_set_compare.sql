-- Independent DuckDB statement of what the key_set_compare job returns.
WITH a AS (SELECT DISTINCT SEC_CUSIP AS k FROM custodian_load),
b AS (SELECT DISTINCT cusip AS k FROM security_master WHERE cusip IS NOT NULL)
SELECT COALESCE(a.k, b.k) AS key_value, CASE WHEN a.k IS NOT NULL AND b.k IS NOT NULL THEN 'both' WHEN a.k IS NOT NULL THEN 'a_only' ELSE 'b_only' END AS side
FROM a FULL OUTER JOIN b ON a.k = b.k
