SELECT user_id, month, session_id,
       count(cat1) FILTER (NOT is_widget) = 0 AS lacks_cat1,
       count(cat2) FILTER (NOT is_widget) = 0 AS lacks_cat2,
       count(*) AS page_views, count(*) FILTER (is_widget) AS widget_views,
       count(*) - count(row_no) AS unlisted_views
FROM clean_recut_applog LEFT JOIN clean_page_catalog USING (page_code)
GROUP BY user_id, month, session_id
HAVING lacks_cat1 OR lacks_cat2
