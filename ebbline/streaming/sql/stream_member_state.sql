SELECT user_id, min(dt) OVER (PARTITION BY user_id) AS first_dt, dt, tier_rank, push_enabled,
       age_gap, achievement_rate
FROM valid_member_days
QUALIFY dt = max(dt) OVER (PARTITION BY user_id)
