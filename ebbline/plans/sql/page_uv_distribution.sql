WITH ranged AS (
    SELECT period, cat1, mean_uv, mean_uv::DECIMAL(18, 1) AS exact,
           (min(mean_uv) OVER menu)::DECIMAL(18, 1) AS low,
           (max(mean_uv) OVER menu)::DECIMAL(18, 1) AS high,
           stddev_samp(mean_uv) OVER menu * pow(count(*) OVER menu, -0.2) AS width
    FROM page_monthly_uv
    WINDOW menu AS (PARTITION BY period, cat1)
), binned AS (
    SELECT *, low + (high - low) * 0.1 * (bin_no - 1) AS lower_edge,
           low + (high - low) * 0.1 * bin_no AS upper_edge,
           (lower_edge + upper_edge)::DOUBLE / 2 AS centre,
           if(high > low, exp(-pow((centre - mean_uv) / width, 2) / 2) / width / sqrt(2 * pi()),
              NULL) AS kernel
    FROM (SELECT *, unnest(range(1, if(high > low, 11, 2)))::INT AS bin_no FROM ranged)
)
SELECT period, cat1, bin_no, centre,
       count(*) FILTER (exact >= lower_edge AND (exact < upper_edge OR upper_edge = high)) AS pages,
       if(avg(kernel) < 1e-12, 0, avg(kernel)) AS density
FROM binned
GROUP BY ALL
