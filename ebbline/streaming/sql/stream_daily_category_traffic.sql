SELECT dt, cat1, count(*) AS views, count(DISTINCT user_id) AS users,
       sum(dwell)::BIGINT AS total_dwell, count(*) FILTER (file_month > month) AS late_views
FROM clean_applog JOIN clean_page_catalog USING (page_code)
WHERE cat1 IS NOT NULL
GROUP BY ALL
