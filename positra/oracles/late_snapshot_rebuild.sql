-- Independent DuckDB statement of what the late_snapshot_rebuild job returns.
WITH known AS (
  SELECT c.*, a.account_id, m.security_id
  FROM custodian_load c
  JOIN account_master a ON a.custodian_account_num = c.ACCT_NUM
  JOIN security_master m ON m.cusip = c.SEC_CUSIP
),
late AS (
  SELECT AS_OF_DT, count(*) AS new_rows
  FROM custodian_load
  WHERE landed_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND ACCT_NUM IN (SELECT custodian_account_num FROM account_master)
    AND SEC_CUSIP IN (SELECT cusip FROM security_master)
  GROUP BY ALL
),
after AS (
  SELECT AS_OF_DT, count(*) AS positions, sum(MKT_VAL) AS total
  FROM (SELECT *, row_number() OVER (PARTITION BY account_id, security_id, AS_OF_DT ORDER BY landed_at DESC, MKT_VAL DESC) AS place FROM known)
  WHERE place = 1
  GROUP BY ALL
),
before AS (
  SELECT AS_OF_DT, count(*) AS positions, sum(MKT_VAL) AS total
  FROM (SELECT *, row_number() OVER (PARTITION BY account_id, security_id, AS_OF_DT ORDER BY landed_at DESC, MKT_VAL DESC) AS place
        FROM known WHERE landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
  WHERE place = 1
  GROUP BY ALL
)
SELECT AS_OF_DT AS position_date, coalesce(b.positions, 0) AS positions_before, a.positions AS positions_after,
       coalesce(b.total, 0) AS value_before, a.total AS value_after, coalesce(l.new_rows, 0) AS new_rows
FROM after a LEFT JOIN before b USING (AS_OF_DT) LEFT JOIN late l USING (AS_OF_DT)
