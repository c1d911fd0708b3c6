WITH windows AS (
    SELECT target.*, past.* EXCLUDE (user_id, month, churned), count(*) OVER one AS window_sessions,
           row_number() OVER (one ORDER BY dt, session_id) AS step
    FROM (SELECT DISTINCT user_id, month, churned FROM session_dataset) target
    JOIN session_dataset past
      ON past.user_id = target.user_id AND date_diff('month', past.month, target.month) IN (0, 1)
    WINDOW one AS (PARTITION BY target.user_id, target.month)
)
SELECT user_id, month, churned, window_sessions, list(session_id ORDER BY step) AS session_ids,
       list((last_day(month) - dt)::INT ORDER BY step) AS days_to_month_end,
       list(gap_days ORDER BY step) AS gap_days, list(page_views ORDER BY step) AS page_views,
       list(points ORDER BY step) AS points,
       list(achievement_rate ORDER BY step) AS achievement_rate
FROM windows
WHERE step > window_sessions - 30
GROUP BY user_id, month, churned, window_sessions
