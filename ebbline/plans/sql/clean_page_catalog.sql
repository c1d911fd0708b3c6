SELECT page_cd AS page_code, row_no, menu_nm_1 AS cat1, menu_nm_2 AS cat2,
       coalesce(page_nm, page_cd) AS page_label,
       coalesce(menu_nm_1 = '위젯' OR menu_nm_2 = '위젯', false) AS is_widget
FROM page_catalog
WHERE page_cd IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY page_cd)
