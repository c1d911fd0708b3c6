WITH at_the_time AS (
    SELECT user_id, file_month AS month, signup_date, paid
    FROM usable_member_rows
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY user_id, file_month)
)
SELECT user_id, month, churned, at_the_time.signup_date,
       CASE later.paid WHEN 'Y' THEN 'paid' WHEN 'N' THEN 'unpaid' ELSE 'absent' END AS later_status
FROM user_month_outcomes
JOIN at_the_time USING (user_id, month)
LEFT JOIN member_snapshot later USING (user_id)
WHERE at_the_time.paid = 'N'
