WITH originals AS (
    SELECT user_id, month, visit_ts, page_code, session_id AS old_id, dwell AS old_dwell,
           row_number() OVER (PARTITION BY user_id, visit_ts, page_code, session_id ORDER BY row_seq) AS nth
    FROM timed_views
), recuts AS (
    SELECT user_id, month, visit_ts, page_code, sesn_id AS old_id, session_id AS new_id, dwell AS new_dwell,
           row_number() OVER (PARTITION BY user_id, visit_ts, page_code, sesn_id ORDER BY row_seq) AS nth
    FROM clean_recut_applog JOIN applog_recut USING (row_seq)
), matched AS (
    SELECT *, new_dwell - old_dwell AS shift
    FROM originals FULL JOIN recuts USING (user_id, month, visit_ts, page_code, old_id, nth)
), linked AS (
    SELECT *, shift IS NOT NULL AND old_id <> '#' AS has_ids,
           count(DISTINCT new_id) FILTER (has_ids) OVER (PARTITION BY user_id, month, old_id) AS new_ids,
           count(DISTINCT old_id) FILTER (has_ids) OVER (PARTITION BY user_id, month, new_id) AS old_ids
    FROM matched
)
SELECT user_id, month, count(shift) AS paired,
       count(*) FILTER (new_dwell IS NULL) AS only_original, count(*) FILTER (old_dwell IS NULL) AS only_recut,
       count(*) FILTER (shift > 0) AS dwell_longer, count(*) FILTER (shift < 0) AS dwell_shorter,
       coalesce(sum(shift), 0)::BIGINT AS dwell_shift, count(shift) FILTER (old_id = '#') AS recovered_views,
       count(DISTINCT old_id) FILTER (new_ids > 1) AS split_sessions,
       count(DISTINCT new_id) FILTER (old_ids > 1) AS merged_sessions
FROM linked GROUP BY user_id, month
