WITH dated AS (
    SELECT 'applog' AS source, file_month, vst_dtm AS day FROM applog
    UNION ALL SELECT 'applog_recut', file_month, vst_dtm FROM applog_recut
    UNION ALL SELECT 'member_days', file_month, dt FROM member_days
    UNION ALL SELECT 'missions', file_month, p_event_apl_dte FROM missions
), leads AS (
    SELECT *, left(replace(day, '-', ''), 6) AS digits FROM dated
)
SELECT source, file_month,
       if(regexp_full_match(digits, '[0-9]{4}(0[1-9]|1[0-2])') AND digits >= '0001',
          try_strptime(digits, '%Y%m')::DATE, NULL) AS month,
       count(*) AS dated_rows
FROM leads GROUP BY ALL
