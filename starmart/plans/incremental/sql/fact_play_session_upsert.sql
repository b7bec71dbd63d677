SELECT play_session_id AS play_session_key, user_id, start_datetime, end_datetime, channel_code,
       status_code, total_score, received_at, duration_minutes
FROM sessions
WHERE play_session_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY play_session_id
    ORDER BY received_at DESC, end_datetime DESC, start_datetime DESC, total_score DESC,
             status_code DESC, channel_code DESC, user_id DESC, duration_minutes DESC)
