-- Independent DuckDB statement of what the profile_drift job returns.
WITH RECURSIVE dates AS (SELECT DISTINCT position_date FROM silver),
firsts AS (SELECT source_system, min(position_date) AS first FROM silver GROUP BY ALL),
profile AS (
  SELECT f.source_system, d.position_date, row_number() OVER (PARTITION BY f.source_system ORDER BY d.position_date) AS place,
         count(s.source_system) AS n,
         coalesce(avg(CASE WHEN s.source_system IS NULL THEN NULL WHEN s.security_master_id IS NULL THEN 1.0 ELSE 0.0 END), 0) AS ids,
         coalesce(avg(CASE WHEN s.source_system IS NULL THEN NULL WHEN s.asset_class IS NULL THEN 1.0 ELSE 0.0 END), 0) AS classes,
         coalesce(avg(CASE WHEN s.source_system IS NULL THEN NULL WHEN s.unrealized_gl IS NULL THEN 1.0 ELSE 0.0 END), 0) AS gains
  FROM firsts f
  JOIN dates d ON d.position_date >= f.first
  LEFT JOIN silver s ON s.source_system = f.source_system AND s.position_date = d.position_date
  GROUP BY f.source_system, d.position_date
),
walk AS (
  SELECT source_system, place, n AS good_n, ids AS good_ids, classes AS good_classes, gains AS good_gains,
         CAST(NULL AS BIGINT) AS last_n, CAST(NULL AS DOUBLE) AS last_ids, CAST(NULL AS DOUBLE) AS last_classes, CAST(NULL AS DOUBLE) AS last_gains
  FROM profile WHERE place = 1
  UNION ALL
  SELECT p.source_system, p.place,
         CASE WHEN ok THEN p.n ELSE good_n END, CASE WHEN ok THEN p.ids ELSE good_ids END,
         CASE WHEN ok THEN p.classes ELSE good_classes END, CASE WHEN ok THEN p.gains ELSE good_gains END,
         good_n, good_ids, good_classes, good_gains
  FROM (
    SELECT w.good_n, w.good_ids, w.good_classes, w.good_gains, q.*,
           abs(q.n - w.good_n) * 20 <= w.good_n AND abs(q.ids - w.good_ids) <= 0.05 + 1e-9
           AND abs(q.classes - w.good_classes) <= 0.05 + 1e-9 AND abs(q.gains - w.good_gains) <= 0.05 + 1e-9 AS ok
    FROM walk w JOIN profile q ON q.source_system = w.source_system AND q.place = w.place + 1
  ) p
)
SELECT p.source_system, p.position_date, m.measure, m.observed, m.expected,
       coalesce(CASE WHEN m.measure = 'rows' THEN abs(m.observed - m.expected) * 20 <= m.expected ELSE abs(m.observed - m.expected) <= 0.05 + 1e-9 END, true) AS passed
FROM profile p
JOIN walk w USING (source_system, place)
CROSS JOIN LATERAL (VALUES
  ('rows', CAST(p.n AS DOUBLE), CAST(w.last_n AS DOUBLE)),
  ('security_master_id', p.ids, w.last_ids),
  ('asset_class', p.classes, w.last_classes),
  ('unrealized_gl', p.gains, w.last_gains)
) AS m(measure, observed, expected)
