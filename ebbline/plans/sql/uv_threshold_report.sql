WITH lines AS (
    SELECT period, unnest((SELECT list(category) FROM category_vocabulary WHERE depth = 1)) AS cat1
    FROM (SELECT DISTINCT period FROM cohort_views)
), judged AS (
    SELECT period, false AS is_total, cat1, low_traffic
    FROM lines LEFT JOIN page_monthly_uv USING (period, cat1)
    UNION ALL
    SELECT period, true, 'SUM', low_traffic
    FROM (SELECT DISTINCT period FROM cohort_views) LEFT JOIN page_monthly_uv USING (period)
)
SELECT period, is_total, cat1, count(low_traffic) AS pages_seen,
       count(*) FILTER (low_traffic) AS pages_removed,
       count(*) FILTER (NOT low_traffic) AS pages_kept
FROM judged
GROUP BY ALL
