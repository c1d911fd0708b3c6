WITH filled AS (
    SELECT 'applog' AS table_name, file_month, count(*) AS total_rows,
           count(COLUMNS(* EXCLUDE (file_month)))
    FROM applog GROUP BY file_month
    UNION ALL BY NAME
    SELECT 'applog_recut' AS table_name, file_month, count(*) AS total_rows,
           count(COLUMNS(* EXCLUDE (file_month)))
    FROM applog_recut GROUP BY file_month
    UNION ALL BY NAME
    SELECT 'member_days' AS table_name, file_month, count(*) AS total_rows,
           count(COLUMNS(* EXCLUDE (file_month)))
    FROM member_days GROUP BY file_month
    UNION ALL BY NAME
    SELECT 'missions' AS table_name, file_month, count(*) AS total_rows,
           count(COLUMNS(* EXCLUDE (file_month)))
    FROM missions GROUP BY file_month
)
SELECT table_name, file_month, column_name,
       CASE WHEN column_name IN ('row_seq', 'party_id', 'sty_tms', 'new_sty_tms') THEN 'bigint'
            WHEN column_name = 'age' OR column_name LIKE '%cnt' THEN 'int'
            ELSE 'string' END AS data_type,
       total_rows, non_null, non_null <> total_rows AS has_null
FROM filled UNPIVOT (
    non_null FOR column_name IN (COLUMNS(* EXCLUDE (table_name, file_month, total_rows)))
)
