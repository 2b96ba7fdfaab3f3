SELECT * EXCLUDE (n_scored, n_fraud) FROM {{weekly_quality}}
