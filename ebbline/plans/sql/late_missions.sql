SELECT * EXCLUDE (device), if(lag_days > 10, 'posted_late', 'other_file') AS reason
FROM valid_missions
WHERE lag_days > 10 OR date_diff('month', file_month, applied_date) NOT IN (0, 1)
