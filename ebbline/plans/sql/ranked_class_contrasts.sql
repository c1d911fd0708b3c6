WITH figures AS (
    SELECT period, churned, cat1, unnest(['uv', 'exit_share', 'dwell']) AS metric,
           unnest([z_score, exit_share, mean_dwell]) AS figure
    FROM cohort_report LEFT JOIN class_category_reach USING (period, churned, cat1)
), contrasts AS (
    SELECT period, metric, cat1, stayed.figure AS retained_value, gone.figure AS churned_value,
           if(stayed.figure > gone.figure, 'retained', 'churned') AS leader,
           round_even(abs(stayed.figure - gone.figure) * 1e6, 0) / 1e6 AS difference
    FROM figures stayed JOIN figures gone USING (period, metric, cat1)
    WHERE stayed.churned = 0 AND gone.churned = 1
)
SELECT *, row_number() OVER (
              PARTITION BY period, metric, leader ORDER BY difference DESC, cat1
          )::INT AS rank_no
FROM contrasts
WHERE difference > 0
