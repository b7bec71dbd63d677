SELECT * FROM dim_status
