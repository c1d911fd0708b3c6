SELECT month, churned, count(*) AS users, sum(n_views)::BIGINT AS page_views,
       sum(n_sessions)::BIGINT AS sessions,
       avg(round_even(n_views / n_sessions * 10, 0) / 10) AS mean_pages_per_session
FROM (
    SELECT user_id, month, count(*) AS n_views, count(DISTINCT session_id) AS n_sessions
    FROM clean_applog GROUP BY ALL
)
JOIN churn_labels USING (user_id, month)
GROUP BY ALL
