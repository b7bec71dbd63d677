SELECT * FROM sessions_by_channel ORDER BY sessions_2024 DESC, channel_name NULLS LAST
