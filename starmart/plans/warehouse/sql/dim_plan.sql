SELECT * FROM dim_plan
