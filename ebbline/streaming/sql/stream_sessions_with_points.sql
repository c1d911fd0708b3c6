SELECT recut_sessions.*, coalesce(events, 0) AS point_events, coalesce(points, 0) AS points
FROM recut_sessions LEFT JOIN daily_points USING (user_id, dt)
