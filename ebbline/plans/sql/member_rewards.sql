-- Each member's reward scheme and its last day.
SELECT user_id, paid, signup_date, if(signup_date < DATE '2020-11-04', 168, 84) AS reward_days,
       signup_date + reward_days AS reward_expiry
FROM member_snapshot
