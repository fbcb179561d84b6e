-- Independent DuckDB statement of what the isin_check_audit job returns.
SELECT security_id, cusip, isin, derived_isin FROM (
  SELECT security_id, cusip, isin,
    CASE WHEN regexp_full_match(cusip, '[A-Za-z0-9]+') THEN 'US' || cusip || CAST(
      list_sum(list_transform(string_split(upper('US' || cusip), ''),
        lambda ch: CASE WHEN ch BETWEEN '0' AND '9' THEN ascii(ch) - 48 ELSE ascii(ch) - 55 END)) % 10 AS VARCHAR) END AS derived_isin
  FROM security_master)
WHERE cusip IS NULL OR derived_isin IS NULL OR isin IS NULL OR isin <> derived_isin
