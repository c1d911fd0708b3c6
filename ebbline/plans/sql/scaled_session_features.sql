WITH figures AS (
    SELECT user_id, month, session_id,
           unnest(['gap_days', 'page_views', 'age', 'age_gap', 'achievement_rate', 'tenure_days',
                   'points']) AS feature,
           unnest([gap_days, page_views, age, age_gap, achievement_rate, tenure_days, points])
               AS raw_value
    FROM session_dataset
), fitted AS (
    SELECT feature, min(raw_value) AS low, max(raw_value) AS high, avg(raw_value) AS mean,
           stddev_pop(raw_value) AS spread
    FROM figures WHERE month <= DATE '2020-06-01' GROUP BY feature HAVING high > low
)
SELECT figures.*, (raw_value - low) / (high - low) AS min_max,
       (raw_value - mean) / spread AS z_score
FROM figures LEFT JOIN fitted USING (feature)
