WITH session_views AS (
    SELECT *
    FROM clean_applog LEFT JOIN clean_page_catalog USING (page_code)
    WHERE month BETWEEN DATE '2020-11-01' AND DATE '2021-02-01' AND cat1 IS DISTINCT FROM '위젯'
), kept AS (
    SELECT user_id, session_id, max(dt) AS dt, count(*) AS page_views,
           last(cat1 ORDER BY visit_ts, row_seq) FILTER (cat1 IS NOT NULL) AS exit_category
    FROM session_views GROUP BY ALL HAVING count(cat1) > 0 AND count(cat2) > 0
), cells AS (
    SELECT user_id, session_id, depth, category, count(*) AS n, avg(dwell) AS mean
    FROM (SELECT *, unnest([1, 2]) AS depth, unnest([cat1, cat2]) AS category FROM session_views)
    GROUP BY ALL
), described AS (
    SELECT user_id, session_id, dt, page_views, exit_category,
           coalesce(dt - lag(dt) OVER (PARTITION BY user_id ORDER BY dt, session_id), 0)
               AS gap_days,
           list(coalesce(n, 0) ORDER BY position) FILTER (depth = 1) AS views_d1,
           list(coalesce(n, 0) ORDER BY position) FILTER (depth = 2) AS views_d2,
           list(coalesce(mean, 0) ORDER BY position) FILTER (depth = 1) AS dwell_d1,
           list(coalesce(mean, 0) ORDER BY position) FILTER (depth = 2) AS dwell_d2
    FROM (SELECT *, unnest([1, 2]) AS depth FROM kept)
    JOIN category_vocabulary USING (depth)
    LEFT JOIN cells USING (user_id, session_id, depth, category)
    GROUP BY user_id, session_id, dt, page_views, exit_category
), states AS (
    SELECT user_id, dt, age_gap, tier_rank, bool_or(signup_date IS NULL) OVER pooled AS repair,
           count(DISTINCT check_date) OVER (pooled ORDER BY dt) AS assessments,
           dt - if(bool_or(signup_date IS NULL) OVER pooled,
                   min(signup_date) OVER pooled, signup_date) AS tenure_days
    FROM valid_member_days
    WHERE month BETWEEN DATE '2020-11-01' AND DATE '2021-02-01'
    WINDOW pooled AS (PARTITION BY user_id)
    QUALIFY NOT repair OR count(DISTINCT signup_date) OVER pooled >= 2
), earned AS (
    SELECT user_id, applied_date AS dt, sum(points) AS points
    FROM clean_missions WHERE device IS NOT NULL GROUP BY ALL
)
SELECT user_id, session_id, dt, gap_days::INT AS gap_days, page_views, age_gap,
       assessments::INT AS assessments, tenure_days::INT AS tenure_days, tier_rank,
       coalesce(points, 0) AS points, churned, views_d1, views_d2, dwell_d1, dwell_d2, exit_category
FROM described
JOIN states USING (user_id, dt)
JOIN stored_labels USING (user_id)
LEFT JOIN earned USING (user_id, dt)
WHERE month = DATE '2021-02-01'
