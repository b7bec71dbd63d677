SELECT month, value AS forecast_sessions FROM monthly_forecasts WHERE series = 'sessions' ORDER BY month
