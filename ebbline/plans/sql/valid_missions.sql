-- The well-formed points events, however late.
SELECT party_id AS user_id, file_month, applied_date, effective_date,
       (applied_date - effective_date)::INT AS lag_days, try_cast(points_value AS DOUBLE) AS points,
       nullif(conn_equip, '#') AS device
FROM (
    SELECT *, try_strptime(p_event_apl_dte, '%Y%m%d')::DATE AS applied_date,
           try_strptime(points_effective_dte, '%Y%m%d')::DATE AS effective_date
    FROM missions
)
WHERE party_id IS NOT NULL AND regexp_full_match(points_value, '-?[0-9]+(\.[0-9]+)?')
  AND strftime(applied_date, '%Y%m%d') = p_event_apl_dte AND year(applied_date) > 0
  AND strftime(effective_date, '%Y%m%d') = points_effective_dte AND year(effective_date) > 0
