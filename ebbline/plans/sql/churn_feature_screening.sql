-- The area under the curve by the rank-sum formula, with tied samples sharing their mean rank.
WITH labelled AS (
    SELECT *, CASE WHEN month <= '2020-06-01' THEN 'train' WHEN month >= '2020-08-01' THEN 'test' END AS part
    FROM user_month_matrices WHERE churned IS NOT NULL
), features AS (
    SELECT unnest(['visited', 'exit_share', 'dwell']) AS feature, depth, category, position
    FROM category_vocabulary
    UNION ALL
    SELECT 'pages_per_session', 0, '', 0
), samples AS (
    SELECT feature, features.depth, category, part, churned,
           CASE feature WHEN 'visited' THEN visited[position] WHEN 'exit_share' THEN exit_share[position]
                WHEN 'dwell' THEN dwell[position] ELSE pages_per_session END AS amount
    FROM features JOIN labelled ON greatest(features.depth, 1) = labelled.depth
), ranked AS (
    SELECT *, (rank() OVER curve + count(*) OVER curve) / 2 AS mean_rank
    FROM samples WHERE amount IS NOT NULL
    WINDOW curve AS (PARTITION BY feature, depth, category, part ORDER BY amount)
), areas AS (
    SELECT feature, depth, category, part, count(*) AS size, sum(churned) AS left_us,
           (sum(mean_rank * churned) - left_us * (left_us + 1) / 2) / nullif(left_us * (size - left_us), 0) AS auc
    FROM ranked GROUP BY feature, depth, category, part
), both_parts AS (
    SELECT feature, depth, category,
           coalesce(max(size) FILTER (part = 'train'), 0) AS train_samples,
           coalesce(max(size) FILTER (part = 'test'), 0) AS test_samples,
           max(auc) FILTER (part = 'train') AS train_auc, max(auc) FILTER (part = 'test') AS test_auc
    FROM features LEFT JOIN areas USING (feature, depth, category) GROUP BY ALL
)
SELECT *, row_number() OVER (
    ORDER BY round(abs(train_auc - 0.5), 9) DESC NULLS LAST, depth, feature, category
)::INT AS rank_no
FROM both_parts
