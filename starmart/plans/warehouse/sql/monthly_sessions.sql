SELECT * FROM monthly_sessions ORDER BY month
