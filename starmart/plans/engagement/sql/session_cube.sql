SELECT grouping(month, channel_name, status_name)::INT AS level, month, channel_name, status_name,
       count(*) AS sessions, count(DISTINCT user_id) AS players, coalesce(sum(played), 0) AS minutes
FROM named_sessions
WHERE play_session_id IS NOT NULL AND day IS NOT NULL
GROUP BY CUBE (month, channel_name, status_name)
HAVING count(*) > 0
