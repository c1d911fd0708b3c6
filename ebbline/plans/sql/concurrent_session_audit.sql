-- Compares every session with every other, and counts the open ones at each start and end.
WITH spans AS (
    SELECT user_id, month, session_id, min(visit_ts) AS opened, max(visit_ts) AS closed, count(*) AS views
    FROM clean_applog GROUP BY ALL
), met AS (
    SELECT user_id, month, own.session_id, own.views, count(*) > 1 AS meets_another
    FROM spans AS own JOIN spans AS other USING (user_id, month)
    WHERE other.opened <= own.closed AND own.opened <= other.closed
    GROUP BY ALL
), instants AS (
    SELECT *, date_diff('second', instant, lead(instant) OVER (PARTITION BY user_id, month ORDER BY instant)) AS pause
    FROM (SELECT DISTINCT user_id, month, unnest([opened, closed]) AS instant FROM spans)
), loads AS (
    SELECT user_id, month, instant, pause, count(*) AS open_now, count(*) FILTER (closed > instant) AS staying
    FROM instants JOIN spans USING (user_id, month)
    WHERE instant BETWEEN opened AND closed
    GROUP BY ALL
), timed AS (
    SELECT user_id, month, max(open_now) AS peak_sessions, first(instant ORDER BY open_now DESC, instant) AS peak_ts,
           coalesce(sum(pause) FILTER (staying >= 1), 0)::BIGINT AS open_seconds,
           coalesce(sum(pause) FILTER (staying >= 2), 0)::BIGINT AS overlap_seconds
    FROM loads GROUP BY user_id, month
), counted AS (
    SELECT user_id, month, count(*) AS sessions, count(*) FILTER (meets_another) AS overlapping_sessions,
           sum(views)::BIGINT AS page_views
    FROM met GROUP BY ALL
)
SELECT user_id, month, sessions, overlapping_sessions, peak_sessions, peak_ts, open_seconds, overlap_seconds,
       page_views, page_views / sum(page_views) OVER (PARTITION BY month) AS view_share
FROM counted JOIN timed USING (user_id, month)
