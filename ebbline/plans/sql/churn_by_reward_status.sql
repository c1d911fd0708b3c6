SELECT month, reward_days, reward_status, count(*) AS users,
       count(*) FILTER (churned = 1) AS churned_users, churned_users / users AS churn_rate
FROM churn_labels JOIN member_rewards USING (user_id)
GROUP BY month, reward_days, reward_status
