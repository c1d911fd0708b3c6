WITH figures AS (
    SELECT period, churned, cat1, unnest(['uv', 'exit_share', 'dwell']) AS metric,
           unnest([min_max, exit_share, mean_dwell]) AS figure
    FROM cohort_report LEFT JOIN class_category_reach USING (period, churned, cat1)
)
SELECT period, metric, cat1, stayed.figure AS retained_value, gone.figure AS churned_value,
       stayed.figure - gone.figure AS retained_lead
FROM (SELECT * FROM figures WHERE churned = 0 AND figure IS NOT NULL) stayed
FULL JOIN (SELECT * FROM figures WHERE churned = 1 AND figure IS NOT NULL) gone
    USING (period, metric, cat1)
