WITH user_days AS (
    SELECT user_id, dt AS day, min(dt) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, dt FROM clean_applog)
), recent AS (
    SELECT day + age::INT AS dt, user_id, first_day, min(age) AS newest, max(age) AS oldest
    FROM user_days, range(31) AS ages(age)
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS dt FROM user_days
)
SELECT dt, count(*) FILTER (newest < 1) AS active_1d, count(*) FILTER (newest < 7) AS active_7d,
       count(*) FILTER (newest < 30) AS active_30d, count(*) FILTER (first_day = dt) AS new_users,
       count(*) FILTER (oldest = 0 AND first_day < dt) AS returned_users,
       count(*) FILTER (newest = 30) AS lost_users, active_1d / nullif(active_30d, 0) AS stickiness
FROM calendar LEFT JOIN recent USING (dt)
GROUP BY dt
