WITH month_end AS (
    SELECT *, date_trunc('month', dt)::DATE AS month
    FROM member_day_features
    QUALIFY dt = max(dt) OVER (PARTITION BY user_id, date_trunc('month', dt))
), earned AS (
    SELECT user_id, date_trunc('month', dt)::DATE AS month, sum(points) AS points
    FROM daily_points GROUP BY ALL
)
SELECT dimension, segment, count(*) AS user_months, count(*) FILTER (churned = 1) AS churned_months,
       churned_months / user_months AS churn_rate
FROM (
    SELECT churned, unnest(['tier', 'gender', 'push', 'age_band', 'points']) AS dimension,
           unnest([tier_rank::TEXT, gender, push_enabled, (floor(age / 10)::INT * 10)::TEXT,
                   if(points > 0, 'Y', 'N')]) AS segment
    FROM stored_labels JOIN month_end USING (user_id, month) LEFT JOIN earned USING (user_id, month)
)
GROUP BY dimension, segment
