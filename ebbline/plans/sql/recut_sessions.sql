-- Every session of the re-cut log, with its day and length.
SELECT user_id, month, session_id, max(dt) AS dt, count(*) AS page_views
FROM clean_recut_applog
GROUP BY ALL
