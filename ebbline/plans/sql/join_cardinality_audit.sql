WITH per_view AS (
    SELECT (SELECT count(*) FROM page_catalog WHERE page_cd = v.page_code) AS "catalog",
           (SELECT count(*) FROM stored_labels l WHERE l.user_id = v.user_id AND l.month = v.month)
               AS labels,
           (SELECT count(*) FROM member_days m
            WHERE m.party_id = v.user_id AND m.file_month = DATE '2021-03-01') AS member_file,
           (SELECT count(*) FROM member_days m
            WHERE m.party_id = v.user_id AND m.dt = strftime(v.dt, '%Y%m%d')) AS member_day
    FROM clean_applog v
)
SELECT join_name, count(matches) AS left_rows, count(*) FILTER (matches = 0) AS unmatched_rows,
       count(*) FILTER (matches > 1) AS multiplied_rows,
       sum(greatest(matches - 1, 0))::BIGINT AS extra_rows, coalesce(max(matches), 0) AS max_matches
FROM (SELECT unnest(['catalog', 'labels', 'member_file', 'member_day']) AS join_name)
LEFT JOIN (SELECT * FROM per_view UNPIVOT (matches FOR join_name IN (COLUMNS(*)))) USING (join_name)
GROUP BY join_name
