SELECT period, cat1, count(*) AS cells,
       round_even(sum(users)::DOUBLE / count(*) * 10, 0) / 10 AS mean_page_uv
FROM page_month_visitors
GROUP BY ALL
