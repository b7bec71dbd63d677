SELECT * FROM dim_user
