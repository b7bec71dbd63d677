SELECT month, value AS forecast_revenue FROM monthly_forecasts WHERE series = 'revenue' ORDER BY month
