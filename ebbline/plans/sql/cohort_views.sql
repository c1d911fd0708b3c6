SELECT row_seq, period, month, user_id, session_id, visit_ts, page_code, dwell, churned, cat1, cat2,
       if(dt - signup_date <= reward_days, 'Y', 'N') AS in_reward,
       (row_number() OVER (
           PARTITION BY period, user_id, session_id ORDER BY visit_ts DESC, row_seq DESC
       ) = 1)::INT AS is_exit
FROM (SELECT *, (month - to_months((month(month) % 3)::INT))::DATE AS period FROM timed_views)
JOIN member_rewards USING (user_id)
LEFT JOIN stored_labels USING (user_id, month)
LEFT JOIN clean_page_catalog USING (page_code)
WHERE paid = 'N'
