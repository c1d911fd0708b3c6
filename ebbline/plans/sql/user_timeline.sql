WITH entries AS (
    SELECT user_id, max(dt) AS dt, 'session' AS kind, session_id, count(*) AS page_views,
           NULL::DOUBLE AS points
    FROM clean_applog GROUP BY user_id, month, session_id
    UNION ALL
    SELECT user_id, applied_date, 'points', NULL, NULL, points FROM clean_missions
)
SELECT row_number() OVER (ORDER BY dt, kind = 'session', session_id, points) AS entry_no, *
FROM entries
WHERE user_id = (SELECT user_id FROM entries GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 1)
QUALIFY entry_no BETWEEN 101 AND 150
