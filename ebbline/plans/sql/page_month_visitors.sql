-- Distinct unpaid members per categorised page and month.
SELECT period, month, page_code, cat1, count(DISTINCT user_id) AS users
FROM cohort_views
WHERE cat1 IS NOT NULL
GROUP BY ALL
