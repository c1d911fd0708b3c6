SELECT user_id, dt, gender, push_enabled, age, health_age, age_gap,
       count(DISTINCT check_date) OVER (PARTITION BY user_id, month ORDER BY dt)::INT
           AS assessments,
       achievement_rate,
       (dt - if(outcome = 'repaired', earliest_signup, signup_date))::INT AS tenure_days, tier_rank
FROM valid_member_days LEFT JOIN signup_repair_audit USING (user_id, month)
WHERE outcome IS DISTINCT FROM 'dropped'
