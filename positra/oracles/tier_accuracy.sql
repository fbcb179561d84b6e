-- Independent DuckDB statement of what the tier_accuracy job returns.
WITH runs AS (SELECT DISTINCT run_id FROM tier_answers),
tiers AS (SELECT * FROM (VALUES ('bronze'), ('silver'), ('gold_naive'), ('gold')) t(tier)),
c AS (SELECT run_id, tier, COUNT(*) AS answered, COUNT(*) FILTER (WHERE status = 'CORRECT') AS correct FROM scored GROUP BY 1, 2),
n AS (SELECT COUNT(*) AS questions FROM questions)
SELECT r.run_id, t.tier, c.answered IS NOT NULL AS tier_run, c.correct, n.questions,
  round(100.0 * c.correct / n.questions, 1) AS pct
FROM runs r CROSS JOIN tiers t CROSS JOIN n LEFT JOIN c ON c.run_id = r.run_id AND c.tier = t.tier
