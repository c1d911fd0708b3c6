WITH due AS (
    SELECT target, strftime(month, '%Y-%m') AS delivery, true AS is_due
    FROM history_months, unnest(['applog', 'applog_recut', 'member_days', 'missions']) AS t(target)
    WHERE target <> 'applog_recut' OR month < DATE '2021-03-01'
    UNION ALL
    SELECT unnest(['page_catalog', 'monthly_class']), 'all', true
), found AS (
    SELECT *, if(target = 'unknown', file_name, coalesce(strftime(file_month, '%Y-%m'), 'all')) AS delivery
    FROM judged_export_lines
)
SELECT target, delivery, count(is_due) > 0 AS expected, count(DISTINCT file_name) AS files,
       count(DISTINCT file_name) FILTER (bad_header) AS bad_headers,
       count(*) FILTER (status = 'ok') AS ok_lines, count(*) FILTER (status <> 'ok') AS rejected_lines,
       first(file_name ORDER BY file_name, line_no) FILTER (status <> 'ok') AS first_bad_file,
       first(line_no ORDER BY file_name, line_no) FILTER (status <> 'ok') AS first_bad_line,
       CASE WHEN files = 0 THEN 'absent' WHEN bad_headers + rejected_lines > 0 THEN 'malformed'
            WHEN ok_lines = 0 THEN 'empty' ELSE 'complete' END AS verdict
FROM due FULL JOIN found USING (target, delivery)
GROUP BY target, delivery
