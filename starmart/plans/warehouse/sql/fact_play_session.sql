SELECT * FROM fact_play_session
