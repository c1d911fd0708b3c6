WITH member_calendar AS (
    SELECT *, unnest(generate_series(
                  greatest(signup_date, DATE '2020-01-01'), DATE '2021-03-31', INTERVAL 1 DAY
              ))::DATE AS dt
    FROM member_rewards WHERE paid = 'N'
), whole_weeks AS (
    SELECT user_id, reward_days, floor((dt - reward_expiry - 1) / 7)::INT AS week_no,
           count(row_seq) AS n_views
    FROM member_calendar LEFT JOIN clean_applog USING (user_id, dt)
    GROUP BY ALL HAVING count(DISTINCT dt) = 7
)
SELECT reward_days, week_no, count(*) AS members, count(*) FILTER (n_views > 0) AS active_members,
       sum(n_views)::BIGINT AS page_views, active_members / members AS active_share
FROM whole_weeks
GROUP BY reward_days, week_no
