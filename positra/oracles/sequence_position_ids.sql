-- Independent DuckDB statement of what the sequence_position_ids job returns.
SELECT account_id, security_id, position_date,
  'POS-' || lpad(CAST(ROW_NUMBER() OVER (ORDER BY position_date, account_id, security_id) AS VARCHAR), 7, '0') AS seq_id FROM canonical
