-- The newest valid row per member and day, with unknown dates as null.
SELECT party_id AS user_id, day AS dt, date_trunc('month', day)::DATE AS month,
       nullif(signup, DATE '9999-12-31') AS signup_date,
       nullif(checked, DATE '9999-12-31') AS check_date,
       gender_cd AS gender, push_alarm_yn AS push_enabled, age,
       coalesce(try_cast(vtlt_age AS INT), 0) AS health_age, health_age - age AS age_gap,
       cur_mbrsh_pd_goal_achv_cnt / nullif(cur_mbrsh_pd_goal_alct_cnt, 0) AS achievement_rate,
       tier_rank
FROM (
    SELECT * EXCLUDE (dt), dt AS day_text, try_strptime(dt, '%Y%m%d')::DATE AS day,
           try_strptime(mbr_scrb_dt, '%Y%m%d')::DATE AS signup,
           try_strptime(vtlt_age_eff_dt, '%Y%m%d')::DATE AS checked,
           CASE cur_mbrsh_rwrd_st_cd WHEN '#' THEN 1 WHEN 'Bronze' THEN 1 WHEN 'Silver' THEN 2
                WHEN 'Gold' THEN 3 WHEN 'Platinum' THEN 4 END AS tier_rank
    FROM member_days
)
WHERE party_id IS NOT NULL AND gender_cd || push_alarm_yn IS NOT NULL AND age IS NOT NULL
  AND cur_mbrsh_pd_goal_alct_cnt IS NOT NULL AND cur_mbrsh_pd_goal_achv_cnt IS NOT NULL
  AND strftime(day, '%Y%m%d') = day_text AND year(day) > 0
  AND strftime(signup, '%Y%m%d') = mbr_scrb_dt AND year(signup) > 0
  AND strftime(checked, '%Y%m%d') = vtlt_age_eff_dt AND year(checked) > 0
  AND regexp_full_match(vtlt_age, '[0-9]{1,3}|NOT_ENOUGH_DATA') AND tier_rank IS NOT NULL
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY party_id, day)
