SELECT user_id, month, period, churned, count(*) AS page_views,
       count(DISTINCT session_id) AS sessions,
       round_even(page_views / sessions * 10, 0) / 10 AS pages_per_session
FROM cohort_views
GROUP BY user_id, month, period, churned
