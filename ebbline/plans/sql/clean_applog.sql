SELECT * FROM timed_views WHERE session_id <> '#'
