WITH history AS (
    SELECT *,
           unnest(generate_series(month - INTERVAL 3 MONTH, month, INTERVAL 1 MONTH))::DATE AS past
    FROM stored_labels
), used AS (
    SELECT user_id, month AS past, count(*) AS n_views, count(DISTINCT session_id) AS n_sessions,
           count(DISTINCT dt) AS n_days
    FROM clean_applog GROUP BY ALL
), earned AS (
    SELECT user_id, date_trunc('month', dt)::DATE AS past, sum(points) AS total
    FROM daily_points GROUP BY ALL
)
SELECT user_id, month, churned, list(coalesce(n_views, 0) ORDER BY past) AS page_views,
       list(coalesce(n_sessions, 0) ORDER BY past) AS sessions,
       list(coalesce(n_days, 0) ORDER BY past) AS active_days,
       list(coalesce(total, 0) ORDER BY past) AS points
FROM history LEFT JOIN used USING (user_id, past) LEFT JOIN earned USING (user_id, past)
WHERE past >= DATE '2020-01-01' OR past = month
GROUP BY user_id, month, churned
