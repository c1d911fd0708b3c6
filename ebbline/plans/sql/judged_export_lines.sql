-- Every line of the exports with its file's target and header. Data lines have a status.
WITH kinds(target, pattern, headings, bigints, ints) AS (
    VALUES
    ('applog', 'applog_MONTH',
     'party_id vst_dtm page_cd sty_tms sesn_id login_yn new_vst_yn tlcom_co_cd bounce_yn log_ymd',
     [1, 4], []),
    ('applog_recut', 'applog_MONTH_new_sesn_id',
     'party_id vst_dtm page_cd sty_tms sesn_id login_yn new_vst_yn tlcom_co_cd bounce_yn log_ymd'
     || ' new_sesn_id new_sty_tms', [1, 4, 12], []),
    ('member_days', 'mbr_MONTH',
     'party_id dt mbr_scrb_dt gender_cd push_alarm_yn age vtlt_age vtlt_age_eff_dt'
     || ' cur_mbrsh_pd_goal_alct_cnt cur_mbrsh_pd_goal_achv_cnt cur_mbrsh_rwrd_st_cd fee_yn fcip_yn'
     || ' ip_insr_cd lst_vst_dt geographical_area receive_ad_yn cancelled_dt', [1], [6, 9, 10]),
    ('missions', 'goal_misn_MONTH',
     'party_id p_event_apl_dte points_effective_dte points_value conn_equip', [1], []),
    ('page_catalog', 'page_code_info', 'menu_nm_1 menu_nm_2 page_nm page_cd', [], []),
    ('monthly_class', 'partyid_monthly_class', 'PartyId month class', [1], [3])
), split AS (
    SELECT file_name, line_no,
           if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text,
           CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
               if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] END AS fields
    FROM export_lines
), files AS (
    SELECT file_name, header, last_line, coalesce(kinds.target, 'unknown') AS target, bigints, ints,
           CASE WHEN contains(pattern, 'MONTH')
                THEN strptime(regexp_extract(file_name, '\d{6}'), '%Y%m')::DATE END AS file_month,
           [list_position(header, name) FOR name IN string_split(headings, ' ')] AS places,
           coalesce(list_count(places) < len(places), false) AS bad_header
    FROM (
        SELECT file_name, any_value(fields) FILTER (line_no = 1) AS header, max(line_no) AS last_line
        FROM split GROUP BY file_name
    )
    LEFT JOIN kinds ON NOT regexp_matches(file_name, '^\D*0000\d\d_') AND regexp_full_match(
        file_name, replace(pattern, 'MONTH', '\d{4}(0[1-9]|1[0-2])') || '_\d+\.csv'
    )
), numbered AS (
    SELECT *, coalesce(year(file_month) * 12 + month(file_month), 0) * (1::BIGINT << 46) - last_line
              + sum(last_line) OVER (PARTITION BY target, file_month ORDER BY file_name) AS first_row
    FROM files
), valued AS (
    SELECT *, [
               if(list_contains(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan',
                                 '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN',
                                 '-1.#QNAN'], fields[place]), NULL, fields[place])
               FOR place IN places
           ] AS texts,
           list_transform(texts, lambda value, place: CASE
               WHEN NOT list_contains(bigints || ints, place) THEN value
               WHEN NOT regexp_full_match(value, '-?\d{1,18}(\.0)?') THEN NULL
               WHEN list_contains(ints, place) THEN try_cast(split_part(value, '.', 1) AS INT)::TEXT
               ELSE try_cast(split_part(value, '.', 1) AS BIGINT)::TEXT
           END) AS typed
    FROM split JOIN numbered USING (file_name)
)
SELECT target, file_month, file_name, line_no, bad_header, (first_row + line_no)::BIGINT AS row_seq,
       typed,
       CASE WHEN line_no = 1 OR text = '' THEN NULL
            WHEN target = 'unknown' THEN 'unknown_file'
            WHEN bad_header THEN 'bad_header'
            WHEN fields IS NULL THEN 'misquoted'
            WHEN len(fields) <> len(header) THEN 'bad_shape'
            WHEN target = 'monthly_class' AND list_count(texts) < 3 THEN 'incomplete'
            WHEN list_count(typed) < list_count(texts) THEN 'bad_value'
            WHEN target = 'monthly_class' AND NOT (
                regexp_full_match(typed[2], '\d{4}-(0[1-9]|1[0-2])') AND typed[2] > '0001'
                AND typed[3] IN ('0', '1')
            ) THEN 'bad_value'
            ELSE 'ok' END AS status
FROM valued
