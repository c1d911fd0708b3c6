WITH headers AS (
    SELECT file_name, len(fields) AS width,
           [list_position(fields, wanted) FOR wanted IN
            ['party_id', 'mbr_scrb_dt', 'fee_yn', 'fcip_yn', 'ip_insr_cd', 'lst_vst_dt']] AS place
    FROM delivered_lines WHERE line_no = 1
), judged AS (
    SELECT *, CASE WHEN len(fields) IS DISTINCT FROM width OR list_count(place) < 6 THEN 'bad_shape'
                   WHEN list_bool_or([missing[p] FOR p IN place]) THEN 'incomplete'
                   WHEN numbers[place[1]] IS NULL OR dates[place[2]] IS NULL
                        OR dates[place[6]] IS NULL THEN 'bad_value'
                   WHEN fields[place[2]] = '99991231' THEN 'no_signup'
                   ELSE 'ok' END AS status
    FROM delivered_lines LEFT JOIN headers USING (file_name) WHERE kind = 'mbr' AND holds_data
), typed AS (
    SELECT line_id, numbers[place[1]] AS user_id, dates[place[2]] AS signup_date,
           fields[place[3]] AS fee_unpaid, fields[place[4]] AS paid_insurance,
           fields[place[5]] AS paid_legacy, dates[place[6]] AS last_login_date
    FROM judged WHERE status = 'ok'
)
SELECT * FROM (SELECT line_id, file_month, status FROM judged) LEFT JOIN typed USING (line_id)
