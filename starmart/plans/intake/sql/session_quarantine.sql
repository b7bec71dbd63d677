SELECT *, channel_found AND status_found AND user_found AS accepted
FROM (
    SELECT play_session_id, user_id, channel_code, status_code, received_at,
           channel_key IS NOT NULL AS channel_found, status_key IS NOT NULL AS status_found,
           EXISTS (FROM accounts a WHERE a.user_id = s.user_id) AS user_found
    FROM named_sessions s)
