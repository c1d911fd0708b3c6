SELECT row_seq, party_id AS user_id, visit_ts, visit_ts::DATE AS dt,
       date_trunc('month', visit_ts)::DATE AS month, page_cd AS page_code,
       new_sty_tms AS dwell, new_sesn_id AS session_id
FROM (
    SELECT *, try_strptime(vst_dtm, '%Y-%m-%d %H:%M:%S') AS visit_ts
    FROM applog_recut
    WHERE COLUMNS(*) IS NOT NULL
)
WHERE strftime(visit_ts, '%Y-%m-%d %H:%M:%S') = vst_dtm
  AND year(visit_ts) NOT IN (0, 1970)
  AND new_sesn_id <> '#'
