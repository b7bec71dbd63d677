SELECT month, channel_name, count(play_session_id) AS sessions, max(received_at) AS last_received_at
FROM named_sessions WHERE day IS NOT NULL GROUP BY ALL
