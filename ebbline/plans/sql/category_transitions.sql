SELECT churned, from_cat1, to_cat1, count(*) AS moves, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY churned, from_cat1) AS share
FROM (
    SELECT user_id, churned, lag(cat1) OVER in_session AS from_cat1, cat1 AS to_cat1
    FROM clean_applog
    JOIN stored_labels USING (user_id, month)
    JOIN clean_page_catalog USING (page_code)
    WHERE cat1 IS NOT NULL
    WINDOW in_session AS (PARTITION BY user_id, month, session_id ORDER BY visit_ts, row_seq)
)
WHERE from_cat1 IS NOT NULL
GROUP BY churned, from_cat1, to_cat1
