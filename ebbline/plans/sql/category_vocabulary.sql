WITH entries AS (
    SELECT 1 AS depth, cat1 AS category, row_no, is_widget FROM clean_page_catalog
    UNION ALL
    SELECT 2, cat2, row_no, is_widget FROM clean_page_catalog
), everywhere AS (
    SELECT depth, category, count(*) AS pages,
           row_number() OVER (PARTITION BY depth ORDER BY min(row_no))::INT AS position
    FROM entries WHERE category IS NOT NULL GROUP BY depth, category
), in_app AS (
    SELECT depth, category,
           row_number() OVER (PARTITION BY depth ORDER BY min(row_no))::INT AS session_position
    FROM entries WHERE category IS NOT NULL AND NOT is_widget GROUP BY depth, category
)
SELECT *, category IN (SELECT category FROM in_app GROUP BY 1 HAVING count(*) = 2) AS at_both_depths
FROM everywhere LEFT JOIN in_app USING (depth, category)
