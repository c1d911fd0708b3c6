WITH numbered AS (
    SELECT row_seq, user_id, visit_ts,
           count(*) FILTER (pause IS NULL OR pause > 1800)
               OVER (PARTITION BY user_id ORDER BY visit_ts, row_seq) AS session_no
    FROM (
        SELECT *, date_diff('second', lag(visit_ts) OVER in_order, visit_ts) AS pause
        FROM timed_views
        WINDOW in_order AS (PARTITION BY user_id ORDER BY visit_ts, row_seq)
    )
)
SELECT *, date_diff('second', visit_ts, lead(visit_ts) OVER in_session) AS new_dwell
FROM numbered
WINDOW in_session AS (PARTITION BY user_id, session_no ORDER BY visit_ts, row_seq)
