SELECT DISTINCT play_session_id, user_id, start_datetime, end_datetime, channel_code, status_code, total_score
FROM sessions
