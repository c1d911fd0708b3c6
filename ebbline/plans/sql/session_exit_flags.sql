SELECT row_seq, user_id, month, session_id,
       row_number() OVER (PARTITION BY user_id ORDER BY visit_ts, session_id, row_seq) AS view_no,
       (lead(row_seq) OVER in_session IS NULL)::INT AS is_exit,
       (lead(session_id) OVER in_file IS DISTINCT FROM session_id)::INT AS is_run_exit
FROM clean_applog
WINDOW in_session AS (PARTITION BY user_id, month, session_id ORDER BY visit_ts, row_seq),
       in_file AS (PARTITION BY user_id, month ORDER BY row_seq)
