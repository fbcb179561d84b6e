SELECT qty FROM per_sec ORDER BY holders DESC, security_id ASC LIMIT 1
