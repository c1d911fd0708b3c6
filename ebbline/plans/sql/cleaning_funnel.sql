WITH complete AS (
    SELECT * FROM applog WHERE COLUMNS(*) IS NOT NULL
), survivors AS (
    SELECT file_month, 0 AS passed FROM applog
    UNION ALL SELECT file_month, 1 FROM complete
    UNION ALL SELECT file_month, 2 FROM complete
              WHERE regexp_full_match(vst_dtm, '[0-9]{17}')
                AND year(try_strptime(left(vst_dtm, 14), '%Y%m%d%H%M%S')) > 0
    UNION ALL SELECT file_month, 3 FROM timed_views
    UNION ALL SELECT file_month, 4 FROM clean_applog
    UNION ALL SELECT file_month, 5 FROM clean_applog JOIN member_snapshot USING (user_id)
    UNION ALL SELECT file_month, 6 FROM clean_applog JOIN member_snapshot USING (user_id)
              WHERE paid = 'N'
)
SELECT file_month, step_no, step, count(*) FILTER (passed = step_no - 1) AS rows_in,
       rows_in - count(*) FILTER (passed = step_no) AS rows_dropped,
       rows_in - rows_dropped AS rows_out
FROM (
    SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step_no,
           unnest(['complete', 'valid_time', 'not_1970', 'has_session', 'known_member', 'unpaid'])
               AS step
    FROM survivors
)
GROUP BY file_month, step_no, step
