SELECT * FROM monthly_revenue ORDER BY month
