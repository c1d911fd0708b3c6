SELECT period, churned, metric,
       row_number() OVER (
           PARTITION BY period, churned, metric ORDER BY metric_value DESC, cat1
       )::INT AS rank_no,
       cat1, metric_value
FROM (
    SELECT period, churned, cat1, unnest(['uv', 'exit_share', 'dwell']) AS metric,
           unnest([mean_uv, exit_share, mean_dwell]) AS metric_value
    FROM cohort_report
)
WHERE metric_value IS NOT NULL
QUALIFY rank_no <= 10
