WITH spells AS (
    SELECT reward_days, list_position(list(churned ORDER BY month), 1) AS churned_after,
           coalesce(churned_after, count(*)) AS duration
    FROM churn_labels JOIN member_rewards USING (user_id)
    GROUP BY user_id, reward_days
), life_table AS (
    SELECT reward_days, month_no, count(*) AS at_risk,
           count(*) FILTER (month_no = churned_after) AS churned_users,
           count(*) FILTER (month_no = duration AND churned_after IS NULL) AS censored_users
    FROM (SELECT *, unnest(generate_series(1, duration))::INT AS month_no FROM spells)
    GROUP BY ALL
)
SELECT *, product(1 - churned_users / at_risk) OVER so_far AS survival
FROM life_table
WINDOW so_far AS (PARTITION BY reward_days ORDER BY month_no)
