SELECT month, count(*) AS reported_sessions, count(DISTINCT play_session_id) AS distinct_sessions,
       count(DISTINCT content) - distinct_sessions AS corrections,
       reported_sessions - count(DISTINCT content) AS copies,
       reported_sessions / distinct_sessions - 1 AS overcount
FROM (
    SELECT *, (play_session_id, user_id, start_datetime, end_datetime,
               channel_code, status_code, total_score) AS content
    FROM sessions WHERE play_session_id IS NOT NULL AND day IS NOT NULL)
GROUP BY month
