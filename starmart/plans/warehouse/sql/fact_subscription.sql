SELECT * FROM fact_subscription
