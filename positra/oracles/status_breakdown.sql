-- Independent DuckDB statement of what the status_breakdown job returns.
WITH rt AS (SELECT DISTINCT run_id, tier FROM scored),
st AS (SELECT * FROM (VALUES ('CORRECT'), ('WRONG'), ('ERROR'), ('NO_DATA')) s(status)),
c AS (SELECT run_id, tier, COALESCE(status, 'ERROR') AS status, COUNT(*) AS n FROM scored GROUP BY 1, 2, 3)
SELECT rt.run_id, rt.tier, st.status, COALESCE(c.n, 0) AS answers
FROM rt CROSS JOIN st LEFT JOIN c ON c.run_id = rt.run_id AND c.tier = rt.tier AND c.status = st.status
