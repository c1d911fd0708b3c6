WITH active AS (SELECT DISTINCT user_id, month FROM timed_views)
SELECT this.user_id, this.month, (later.user_id IS NULL)::INT AS churned
FROM active this
LEFT JOIN active later
       ON later.user_id = this.user_id AND later.month = this.month + INTERVAL 1 MONTH
WHERE this.month BETWEEN DATE '2020-01-01' AND DATE '2021-02-01'
