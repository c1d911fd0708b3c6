WITH counts AS (
    SELECT period, churned, ceil(pages_per_session)::INT AS depth_bin, count(*) AS n
    FROM pages_per_session
    WHERE churned IS NOT NULL AND pages_per_session < 30
    GROUP BY ALL
), filled AS (
    SELECT period, churned, depth_bin, coalesce(n, 0) AS user_months
    FROM (SELECT DISTINCT period, churned FROM counts)
    JOIN (SELECT DISTINCT period, depth_bin FROM counts) USING (period)
    LEFT JOIN counts USING (period, churned, depth_bin)
)
SELECT *, (user_months - avg(user_months) OVER bins)
              / nullif(stddev_samp(user_months) OVER bins, 0) AS z_score
FROM filled
WINDOW bins AS (PARTITION BY period, churned)
