WITH states AS (
    SELECT party_id AS user_id, try_strptime(dt, '%Y%m%d')::DATE AS day, cur_mbrsh_rwrd_st_cd AS tier,
           push_alarm_yn AS push_enabled, if('Y' IN (fcip_yn, ip_insr_cd), 'Y', 'N') AS paid
    FROM member_days
    WHERE party_id IS NOT NULL AND (tier || push_enabled || fcip_yn || ip_insr_cd) IS NOT NULL
      AND regexp_full_match(dt, '\d{8}') AND dt BETWEEN '0001' AND '99991230' AND day IS NOT NULL
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY party_id, dt)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day)
              - row_number() OVER (PARTITION BY user_id, tier, push_enabled, paid ORDER BY day) AS island
    FROM states
)
SELECT user_id, row_number() OVER in_order::INT AS version, min(day) AS valid_from,
       lead(min(day)) OVER in_order AS valid_to, max(day) AS last_seen, count(*) AS snapshots,
       tier, push_enabled, paid
FROM islands
GROUP BY user_id, tier, push_enabled, paid, island
WINDOW in_order AS (PARTITION BY user_id ORDER BY min(day))
