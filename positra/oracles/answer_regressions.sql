-- Independent DuckDB statement of what the answer_regressions job returns.
WITH kept AS (
  SELECT run_id, tier, question_id, coalesce(arg_max(coalesce(status, 'ERROR'), answer_id), 'ERROR') AS status
  FROM scored
  WHERE question_id IN (SELECT question_id FROM questions)
  GROUP BY ALL
),
compared AS (
  SELECT *, lag(run_id) OVER w AS previous_run_id, lag(status) OVER w AS previous_status
  FROM kept
  WINDOW w AS (PARTITION BY tier, question_id ORDER BY run_id)
)
SELECT run_id, tier, question_id, previous_run_id, previous_status, status,
       CASE WHEN previous_status = 'CORRECT' THEN 'regressed' WHEN status = 'CORRECT' THEN 'fixed' ELSE 'other' END AS change
FROM compared
WHERE status <> previous_status
