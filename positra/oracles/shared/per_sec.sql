SELECT security_id, COUNT(DISTINCT account_id) AS holders, SUM(quantity) AS qty FROM day GROUP BY security_id
