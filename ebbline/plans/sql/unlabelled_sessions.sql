SELECT user_id, month, sessions, page_views,
       CASE WHEN month NOT IN (SELECT month FROM stored_labels) THEN 'month_unlabelled'
            WHEN paid IS NULL THEN 'unknown_member' WHEN paid = 'Y' THEN 'paid_member'
            ELSE 'label_missing' END AS reason
FROM (
    SELECT user_id, month, count(DISTINCT session_id) AS sessions, count(*) AS page_views
    FROM clean_recut_applog ANTI JOIN stored_labels USING (user_id, month)
    GROUP BY ALL
)
LEFT JOIN member_snapshot USING (user_id)
