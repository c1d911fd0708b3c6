SELECT month,
       count(DISTINCT file_name) FILTER (kind = 'applog') AS applog_files,
       count(DISTINCT file_name) FILTER (kind = 'mbr') AS member_files,
       count(DISTINCT file_name) FILTER (kind = 'goal_misn') AS mission_files,
       count(*) FILTER (kind = 'applog' AND holds_data) AS applog_lines,
       count(*) FILTER (kind = 'mbr' AND holds_data) AS member_lines,
       count(*) FILTER (kind = 'goal_misn' AND holds_data) AS mission_lines,
       previous_missions, previous_missions AND count(DISTINCT kind) = 3 AS ready
FROM (
    SELECT month, month = DATE '2020-01-01' OR month - INTERVAL 1 MONTH IN (
               SELECT file_month FROM delivered_lines WHERE kind = 'goal_misn'
           ) AS previous_missions
    FROM history_months
)
LEFT JOIN delivered_lines ON file_month = month
GROUP BY month, previous_missions
