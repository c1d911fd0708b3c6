SELECT period, churned, count(*) AS user_months, avg(depth) AS mean_depth,
       stddev_samp(depth) AS std_depth, min(depth) AS min_depth, quantile_cont(depth, 0.25) AS p25,
       quantile_cont(depth, 0.5) AS p50, quantile_cont(depth, 0.75) AS p75, max(depth) AS max_depth
FROM (SELECT period, churned, pages_per_session AS depth FROM pages_per_session)
WHERE churned IS NOT NULL
GROUP BY ALL
