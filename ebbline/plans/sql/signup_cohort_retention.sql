WITH cohorts AS (
    SELECT user_id, date_trunc('month', signup_date)::DATE AS signup_month
    FROM member_snapshot WHERE paid = 'N'
)
SELECT signup_month, month, date_diff('month', signup_month, month)::INT AS months_since_signup,
       count(*) AS cohort_size, count(seen) AS active_users, active_users / cohort_size AS retention
FROM cohorts
JOIN history_months ON month >= signup_month
LEFT JOIN (SELECT DISTINCT user_id, month, true AS seen FROM clean_applog) USING (user_id, month)
GROUP BY signup_month, month
