SELECT time_bucket(INTERVAL 15 MINUTE, start_instant) - to_minutes(15 * n) AS window_start,
       count(*) AS sessions, coalesce(sum(played), 0) AS minutes
FROM sessions, range(4) quarters(n)
WHERE play_session_id IS NOT NULL AND received_at <= start_instant + INTERVAL 24 HOUR
GROUP BY 1
