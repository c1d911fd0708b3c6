SELECT user_id, month, count(*) AS member_rows, count(*) - count(signup_date) AS unknown_rows,
       count(DISTINCT signup_date) AS known_dates, min(signup_date) AS earliest_signup,
       CASE WHEN unknown_rows = 0 THEN 'unchanged' WHEN known_dates >= 2 THEN 'repaired'
            ELSE 'dropped' END AS outcome
FROM valid_member_days
GROUP BY user_id, month
HAVING unknown_rows > 0 OR known_dates > 1
