SELECT c.*, m.asset_class FROM canonical c LEFT JOIN security_master m ON m.security_id = c.security_id
WHERE c.position_date = DATE '2024-12-31'
