SELECT user_id, applied_date AS dt, count(*) AS events, sum(points) AS points
FROM clean_missions
WHERE date_diff('month', file_month, applied_date) IN (0, 1)
GROUP BY ALL
