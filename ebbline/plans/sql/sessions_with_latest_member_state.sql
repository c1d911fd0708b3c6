SELECT visit.user_id, month, session_id, visit.dt, state.dt AS state_dt,
       (visit.dt - state.dt)::INT AS state_age_days, tier_rank, achievement_rate, age_gap
FROM recut_sessions visit
ASOF LEFT JOIN member_day_features state ON visit.user_id = state.user_id AND visit.dt >= state.dt
