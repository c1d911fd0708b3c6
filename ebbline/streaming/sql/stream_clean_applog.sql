SELECT row_seq, user_id, visit_ts, month, page_code, dwell, session_id,
       date_diff('month', month, file_month)::INT AS months_late
FROM clean_applog
