SELECT row_number() OVER (
           ORDER BY first_received_at, play_session_id, user_id, start_datetime, end_datetime,
                    channel_code, status_code, total_score) AS session_key, *
FROM (
    SELECT play_session_id, user_id, start_datetime, end_datetime, channel_code, status_code,
           total_score, min(received_at) AS first_received_at
    FROM sessions GROUP BY ALL)
