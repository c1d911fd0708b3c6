-- A row of nulls is added to each table, so that an empty one still shows its columns.
WITH cells AS (
    SELECT 'applog' AS table_name, column_name, cell
    FROM (FROM applog UNION ALL BY NAME SELECT NULL AS party_id) UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (row_seq, file_month, party_id, sty_tms)))
    )
    UNION ALL
    SELECT 'member_days', column_name, cell
    FROM (FROM member_days UNION ALL BY NAME SELECT NULL AS party_id) UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (
            row_seq, file_month, party_id, age,
            cur_mbrsh_pd_goal_alct_cnt, cur_mbrsh_pd_goal_achv_cnt
        )))
    )
    UNION ALL
    SELECT 'missions', column_name, cell
    FROM (FROM missions UNION ALL BY NAME SELECT NULL AS party_id) UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (file_month, party_id)))
    )
    UNION ALL
    SELECT 'page_catalog', column_name, cell
    FROM (FROM page_catalog UNION ALL BY NAME SELECT NULL AS row_no) UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no)))
    )
)
SELECT table_name, column_name, sum(n)::BIGINT AS non_null, count(cell) AS distinct_values,
       first(cell ORDER BY n DESC, cell) AS top_value, max(n) AS top_count
FROM (SELECT table_name, column_name, cell, count(cell) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
