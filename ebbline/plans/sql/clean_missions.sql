SELECT * FROM valid_missions WHERE lag_days <= 10
