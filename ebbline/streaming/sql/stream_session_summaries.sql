SELECT user_id, month, session_id, min(visit_ts) AS first_ts, max(visit_ts) AS last_ts,
       count(*) AS page_views, sum(dwell)::BIGINT AS total_dwell,
       last(cat1 ORDER BY visit_ts, row_seq) FILTER (cat1 IS NOT NULL AND NOT is_widget)
           AS exit_category
FROM clean_recut_applog LEFT JOIN clean_page_catalog USING (page_code)
GROUP BY ALL
