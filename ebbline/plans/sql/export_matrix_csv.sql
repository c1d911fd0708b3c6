SELECT * FROM user_month_matrix_depth1
