WITH active AS (
    SELECT user_id, month, max(visit_ts) AS last_visit_ts
    FROM clean_applog JOIN member_snapshot USING (user_id)
    WHERE paid = 'N'
    GROUP BY ALL
)
SELECT this.*, CASE WHEN later.user_id IS NOT NULL THEN 0
                    WHEN this.month < max(this.month) OVER () THEN 1 END AS churned
FROM active this
LEFT JOIN active later
       ON later.user_id = this.user_id AND later.month = this.month + INTERVAL 1 MONTH
