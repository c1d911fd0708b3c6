SELECT user_id, month, session_id, dt, gap_days, page_views,
       (dense_rank() OVER (ORDER BY gender) - 1)::INT AS gender_code,
       (dense_rank() OVER (ORDER BY push_enabled) - 1)::INT AS push_code,
       age, health_age, age_gap, assessments, coalesce(achievement_rate, 0) AS achievement_rate,
       tenure_days, tier_rank, coalesce(points, 0) AS points, churned, reward_expiry,
       CASE sign(date_diff('month', month, reward_expiry)) WHEN 1 THEN 'Y' WHEN 0 THEN 'Y->N'
            ELSE 'N' END AS reward_status,
       views_d1, views_d2, dwell_d1, dwell_d2, exit_category
FROM session_features
JOIN member_day_features USING (user_id, dt)
JOIN stored_labels USING (user_id, month)
LEFT JOIN daily_points USING (user_id, dt)
LEFT JOIN member_rewards USING (user_id)
