WITH totals AS (
    SELECT period, churned, cat1, count(*) AS views, sum(is_exit) AS exits,
           count(*) FILTER (NOT low_traffic) AS dwell_views,
           (sum(dwell) FILTER (NOT low_traffic))::DOUBLE / dwell_views AS mean_dwell
    FROM cohort_views JOIN page_monthly_uv USING (period, page_code, cat1)
    WHERE churned IS NOT NULL
    GROUP BY period, churned, cat1
)
SELECT period, churned, cat1, coalesce(views, 0) AS views, mean_uv,
       round_even(coalesce(exits, 0)::DOUBLE / nullif(class_exits, 0) * 100 * 100, 0) / 100
           AS exit_share,
       coalesce(dwell_views, 0) AS dwell_views, mean_dwell
FROM (SELECT period, churned, sum(exits) AS class_exits FROM totals GROUP BY ALL)
JOIN (SELECT DISTINCT period, cat1 FROM totals) USING (period)
LEFT JOIN totals USING (period, churned, cat1)
LEFT JOIN class_category_reach USING (period, churned, cat1)
