WITH judged AS (
    SELECT *, try_strptime(left(fields[2], 14), '%Y%m%d%H%M%S') AS visited,
           CASE WHEN len(fields) <> 10 THEN 'bad_shape'
                WHEN list_bool_or(missing) THEN 'incomplete'
                WHEN numbers[1] IS NULL OR numbers[4] IS NULL OR visited IS NULL
                     OR year(visited) = 0 OR NOT regexp_full_match(fields[2], '[0-9]{17}')
                     THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM delivered_lines WHERE kind = 'applog' AND holds_data
), typed AS (
    SELECT line_id, numbers[1] AS user_id, visited AS visit_ts, fields[3] AS page_code,
           numbers[4] AS dwell, fields[5] AS session_id
    FROM judged WHERE status = 'ok'
)
SELECT * FROM (SELECT line_id, file_month, status FROM judged) LEFT JOIN typed USING (line_id)
