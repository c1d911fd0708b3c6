WITH session_views AS (
    SELECT *
    FROM clean_recut_applog
    JOIN stored_labels USING (user_id, month)
    LEFT JOIN (SELECT * FROM clean_page_catalog WHERE NOT is_widget) USING (page_code)
), kept AS (
    SELECT user_id, month, session_id, max(dt) AS dt, count(*) AS page_views,
           last(cat1 ORDER BY visit_ts, row_seq) FILTER (cat1 IS NOT NULL) AS exit_category
    FROM session_views GROUP BY ALL HAVING count(cat1) > 0 AND count(cat2) > 0
), cells AS (
    SELECT user_id, month, session_id, depth, category, count(*) AS n, avg(dwell) AS mean
    FROM (SELECT *, unnest([1, 2]) AS depth, unnest([cat1, cat2]) AS category FROM session_views)
    GROUP BY ALL
)
SELECT user_id, month, session_id, dt,
       coalesce(dt - lag(dt) OVER (PARTITION BY user_id, month ORDER BY dt, session_id), 0)::INT
           AS gap_days,
       page_views,
       list(coalesce(n, 0) ORDER BY session_position) FILTER (depth = 1) AS views_d1,
       list(coalesce(n, 0) ORDER BY session_position) FILTER (depth = 2) AS views_d2,
       list(coalesce(mean, 0) ORDER BY session_position) FILTER (depth = 1) AS dwell_d1,
       list(coalesce(mean, 0) ORDER BY session_position) FILTER (depth = 2) AS dwell_d2,
       exit_category
FROM (SELECT *, unnest([1, 2]) AS depth FROM kept)
JOIN category_vocabulary USING (depth)
LEFT JOIN cells USING (user_id, month, session_id, depth, category)
WHERE session_position IS NOT NULL
GROUP BY user_id, month, session_id, dt, page_views, exit_category
