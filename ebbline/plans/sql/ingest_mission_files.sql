WITH judged AS (
    SELECT *, CASE WHEN len(fields) <> 5 THEN 'bad_shape'
                   WHEN list_bool_or(missing[1:4]) OR '#' IN fields[1:4] THEN 'incomplete'
                   WHEN numbers[1] IS NULL OR dates[2] IS NULL OR dates[3] IS NULL
                        OR NOT regexp_full_match(fields[4], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_value'
                   ELSE 'ok' END AS status
    FROM delivered_lines WHERE kind = 'goal_misn' AND holds_data
), typed AS (
    SELECT line_id, numbers[1] AS user_id, dates[2] AS applied_date, dates[3] AS effective_date,
           try_cast(fields[4] AS DOUBLE) AS points,
           if(missing[5] OR fields[5] = '#', NULL, fields[5]) AS device
    FROM judged WHERE status = 'ok'
)
SELECT * FROM (SELECT line_id, file_month, status FROM judged) LEFT JOIN typed USING (line_id)
