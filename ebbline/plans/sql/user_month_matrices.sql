-- The user-month matrix at both menu depths.
WITH member_views AS (
    SELECT user_id, month, session_id, dwell, cat1, cat2,
           row_number() OVER (
               PARTITION BY user_id, month, session_id ORDER BY visit_ts DESC, row_seq DESC
           ) = 1 AS is_exit,
           cat1 IS NULL OR count(DISTINCT user_id) OVER (PARTITION BY month, page_code) >= 50
               AS timed
    FROM clean_applog
    JOIN member_snapshot USING (user_id)
    LEFT JOIN clean_page_catalog USING (page_code)
    WHERE paid = 'N'
), by_depth AS (
    SELECT *, unnest([1, 2]) AS depth, unnest([cat1, cat2]) AS category FROM member_views
), user_months AS (
    SELECT user_id, month, depth,
           round_even(count(*) / count(DISTINCT session_id) * 10, 0) / 10 AS pages_per_session,
           count(category) AS all_views, count(category) FILTER (is_exit) AS all_exits,
           count(category) FILTER (timed) AS all_timed
    FROM by_depth GROUP BY ALL
), cells AS (
    SELECT user_id, month, depth, category, 1 AS seen, count(*) FILTER (is_exit) AS exits,
           (sum(dwell) FILTER (timed))::DOUBLE / count(*) FILTER (timed) AS mean_dwell
    FROM by_depth GROUP BY ALL
)
SELECT depth, user_id, month, churned, pages_per_session,
       if(all_views > 0, list(coalesce(seen, 0) ORDER BY position), NULL) AS visited,
       if(all_exits > 0,
          list(round_even(coalesce(exits, 0) / all_exits * 100 * 100, 0) / 100 ORDER BY position),
          NULL) AS exit_share,
       if(all_timed > 0,
          list(round_even(coalesce(mean_dwell, 0) * 100, 0) / 100 ORDER BY position), NULL) AS dwell
FROM user_months
LEFT JOIN category_vocabulary USING (depth)
LEFT JOIN cells USING (user_id, month, depth, category)
LEFT JOIN stored_labels USING (user_id, month)
GROUP BY depth, user_id, month, churned, pages_per_session, all_views, all_exits, all_timed
