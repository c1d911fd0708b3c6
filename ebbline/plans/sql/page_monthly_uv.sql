SELECT period, page_code, cat1, page_label, count(*)::INT AS months,
       round_even(sum(users)::DOUBLE / count(*) * 10, 0) / 10 AS mean_uv,
       mean_uv < 50 AS low_traffic
FROM page_month_visitors JOIN clean_page_catalog USING (page_code, cat1)
GROUP BY period, page_code, cat1, page_label
