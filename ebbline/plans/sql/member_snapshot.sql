SELECT user_id, signup_date, last_login_date, fee_unpaid, paid
FROM usable_member_rows
WHERE file_month = DATE '2021-03-01'
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY user_id)
