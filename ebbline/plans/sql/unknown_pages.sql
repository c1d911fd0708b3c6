SELECT page_code, if(row_no IS NULL, 'unlisted', 'no_category') AS problem, count(*) AS views,
       count(DISTINCT user_id) AS users, min(visit_ts) AS first_seen, max(visit_ts) AS last_seen
FROM clean_applog LEFT JOIN clean_page_catalog USING (page_code)
WHERE cat1 IS NULL
GROUP BY ALL
