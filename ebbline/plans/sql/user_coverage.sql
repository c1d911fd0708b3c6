WITH presence AS (
    SELECT party_id AS user_id, file_month AS month, 'log' AS origin FROM applog
    UNION SELECT party_id, file_month, 'member' FROM member_days
    UNION SELECT party_id, file_month, 'mission' FROM missions
    UNION SELECT user_id, month, 'label' FROM stored_labels
)
SELECT month, 'log' IN origins AS in_applog, 'member' IN origins AS in_members,
       'mission' IN origins AS in_missions, 'label' IN origins AS in_labels, count(*) AS users
FROM (SELECT user_id, month, list(origin) AS origins FROM presence GROUP BY ALL)
WHERE user_id IS NOT NULL
GROUP BY ALL
