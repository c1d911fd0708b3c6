-- The member rows that can say who is a member and whether they pay.
SELECT party_id AS user_id, file_month, row_seq, signup_date, last_login_date, fee_yn AS fee_unpaid,
       if('Y' IN (fcip_yn, ip_insr_cd), 'Y', 'N') AS paid
FROM (
    SELECT *, try_strptime(mbr_scrb_dt, '%Y%m%d')::DATE AS signup_date,
           try_strptime(lst_vst_dt, '%Y%m%d')::DATE AS last_login_date
    FROM member_days
)
WHERE party_id IS NOT NULL AND fee_yn || fcip_yn || ip_insr_cd IS NOT NULL
  AND strftime(signup_date, '%Y%m%d') = mbr_scrb_dt AND year(signup_date) > 0
  AND strftime(last_login_date, '%Y%m%d') = lst_vst_dt AND year(last_login_date) > 0
  AND mbr_scrb_dt <> '99991231'
