-- Independent DuckDB statement of what the extract_answer job returns.
SELECT a.answer_id,
  CASE WHEN a.answer_rows IS NULL THEN NULL
       WHEN q.result_type = 'row_count' THEN CAST(len(a.answer_rows) AS DOUBLE)
       ELSE list_filter(list_transform(a.answer_rows[1], lambda c: CASE WHEN regexp_full_match(regexp_replace(replace(replace(replace(c.value, ',', ''), '$', ''), '%', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(replace(replace(c.value, ',', ''), '$', ''), '%', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END), lambda v: v IS NOT NULL)[1] END AS value
FROM tier_answers a LEFT JOIN questions q USING (question_id)
