SELECT user_id, signup_date, last_login_date, paid,
       min(file_month) OVER (PARTITION BY user_id) AS first_file, file_month AS last_file
FROM usable_member_rows
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_month DESC, row_seq DESC) = 1
