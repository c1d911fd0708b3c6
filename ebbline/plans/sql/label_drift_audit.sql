SELECT user_id, month, kept.churned AS stored_class, fresh.churned AS fresh_class,
       CASE WHEN fresh.churned IS NULL THEN 'only_stored'
            WHEN kept.churned IS NULL THEN 'only_fresh' ELSE 'changed' END AS finding
FROM stored_labels kept FULL JOIN churn_labels fresh USING (user_id, month)
WHERE kept.churned IS DISTINCT FROM fresh.churned
