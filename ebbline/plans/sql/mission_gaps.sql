SELECT user_id, applied_date,
       coalesce(applied_date - lag(applied_date) OVER in_order, 0)::INT AS gap_days
FROM clean_missions
WINDOW in_order AS (PARTITION BY user_id ORDER BY applied_date)
QUALIFY gap_days < 5
