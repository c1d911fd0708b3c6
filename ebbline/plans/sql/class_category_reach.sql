WITH reach AS (
    SELECT period, churned, cat1, count(DISTINCT month)::INT AS months,
           round_even(count(DISTINCT (user_id, month)) / months * 10, 0) / 10 AS mean_uv
    FROM cohort_views
    WHERE churned IS NOT NULL AND cat1 IS NOT NULL
    GROUP BY period, churned, cat1
), varying_classes AS (
    SELECT period, churned, min(mean_uv) AS low, max(mean_uv) AS high, avg(mean_uv) AS mean,
           stddev_pop(mean_uv) AS spread
    FROM reach GROUP BY period, churned HAVING high > low
)
SELECT reach.*, (mean_uv - mean) / spread AS z_score, (mean_uv - low) / (high - low) AS min_max
FROM reach LEFT JOIN varying_classes USING (period, churned)
