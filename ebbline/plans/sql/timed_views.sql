-- The complete log rows with a real time outside 1970, with or without a session id.
SELECT row_seq, file_month, party_id AS user_id, visit_ts, visit_ts::DATE AS dt,
       date_trunc('month', visit_ts)::DATE AS month, page_cd AS page_code, sty_tms AS dwell,
       sesn_id AS session_id, CASE new_vst_yn WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS new_visit
FROM (
    SELECT *, try_strptime(left(vst_dtm, 14), '%Y%m%d%H%M%S') AS visit_ts
    FROM applog
    WHERE COLUMNS(*) IS NOT NULL
)
WHERE regexp_full_match(vst_dtm, '[0-9]{17}')
  AND strftime(visit_ts, '%Y%m%d%H%M%S') = left(vst_dtm, 14)
  AND year(visit_ts) NOT IN (0, 1970)
