SELECT channel_name, (isodow(day) - 1)::INT AS dow, hour(start_datetime)::INT AS hour,
       count(*) AS sessions, count(*) / sum(count(*)) OVER (PARTITION BY channel_name) AS share,
       median(played) AS median_minutes
FROM named_sessions
WHERE play_session_id IS NOT NULL AND day IS NOT NULL
GROUP BY 1, 2, 3
