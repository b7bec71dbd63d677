SELECT month, count(play_session_id) FILTER (received_at < DATE '2025-01-01') AS sessions_before,
       count(play_session_id) AS sessions_after,
       count(*) FILTER (received_at >= DATE '2025-01-01') AS rows_added
FROM sessions GROUP BY month
