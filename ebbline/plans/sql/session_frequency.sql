SELECT month, count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, dt)) AS user_days,
       sessions / users AS sessions_per_user, sessions / user_days AS sessions_per_user_day
FROM session_dataset
GROUP BY month
