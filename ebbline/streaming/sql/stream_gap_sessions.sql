SELECT user_id, min(visit_ts) AS first_ts, max(visit_ts) AS last_ts, count(*) AS page_views,
       sum(dwell)::BIGINT AS total_dwell
FROM recut_sessions_by_gap JOIN timed_views USING (row_seq, user_id, visit_ts)
GROUP BY user_id, session_no
