SELECT user_id, month, session_id, churned, reward_expiry, reward_status
FROM session_dataset
WHERE churned IS NULL OR reward_expiry IS NULL OR reward_status IS NULL
