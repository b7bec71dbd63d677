SELECT month, count(*) AS sessions,
       avg((received_at <= start_instant + INTERVAL 1 HOUR)::INT) AS within_hour,
       avg((received_at <= start_instant + INTERVAL 1 DAY)::INT) AS within_day,
       avg((received_at <= start_instant + INTERVAL 7 DAY)::INT) AS within_week,
       avg((received_at <= start_instant + INTERVAL 30 DAY)::INT) AS within_month,
       max(received_at) AS last_received_at
FROM sessions
WHERE play_session_id IS NOT NULL AND day IS NOT NULL
GROUP BY month
