SELECT * FROM dim_channel
