-- The exported label file, typed.
SELECT party_id AS user_id, (label_month || '-01')::DATE AS month, churn_class AS churned
FROM monthly_class
