SELECT user_id, month, churned, reward_expiry,
       CASE sign(date_diff('month', month, reward_expiry)) WHEN 1 THEN 'Y' WHEN 0 THEN 'Y->N'
            ELSE 'N' END AS reward_status
FROM user_month_outcomes JOIN member_rewards USING (user_id)
WHERE paid = 'N'
