SELECT * EXCLUDE (depth) FROM user_month_matrices WHERE depth = 1
