SELECT *, CASE WHEN row_seq NOT IN (SELECT row_seq FROM applog WHERE COLUMNS(*) IS NOT NULL)
                   THEN 'complete'
               WHEN row_seq IN (SELECT row_seq FROM timed_views) THEN 'has_session'
               WHEN regexp_full_match(vst_dtm, '[0-9]{17}')
                    AND year(try_strptime(left(vst_dtm, 14), '%Y%m%d%H%M%S')) = 1970 THEN 'not_1970'
               ELSE 'valid_time' END AS failed_rule
FROM applog ANTI JOIN clean_applog USING (row_seq)
