WITH arrivals AS (
    SELECT user_id, month,
           CASE WHEN min(file_month) <= DATE '2021-01-01' THEN 1
                WHEN min(file_month) <= DATE '2021-02-01' THEN 2 ELSE 3 END AS run
    FROM clean_applog GROUP BY ALL
)
SELECT final.*,
       greatest(this.run, date_diff('month', DATE '2020-11-01', final.month))::INT AS first_run,
       if(later.run <= first_run, 0, 1) AS first_churned
FROM churn_labels final
JOIN arrivals this USING (user_id, month)
LEFT JOIN arrivals later
       ON later.user_id = final.user_id AND later.month = final.month + INTERVAL 1 MONTH
