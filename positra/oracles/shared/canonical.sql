SELECT account_id, security_id, position_date,
       CAST(round_even(raw_quantity, 0) AS DECIMAL(18,4)) AS quantity,
       CAST(close_price AS DECIMAL(18,4)) AS market_price,
       CAST(ROUND(CAST(raw_quantity AS DECIMAL(19,4)) * close_price, 2) AS DECIMAL(18,2)) AS market_value,
       CAST(cost_sum AS DECIMAL(18,2)) AS cost_basis,
       CAST(CAST(ROUND(CAST(raw_quantity AS DECIMAL(19,4)) * close_price, 2) AS DECIMAL(18,2)) - CAST(cost_sum AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS unrealized_gain_loss
FROM canonical_raw
