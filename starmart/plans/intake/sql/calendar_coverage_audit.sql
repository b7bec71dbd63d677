SELECT column_name, count(*) AS dated_rows, count(*) FILTER (missing) AS unkeyed_rows,
       count(DISTINCT day) FILTER (missing) AS missing_dates,
       min(day) FILTER (missing) AS first_missing_date
FROM (
    SELECT *, min(received_at) OVER (PARTITION BY day) >= '2025-01-01' AS missing
    FROM (
        SELECT 'user_play_session.start_datetime', day, received_at FROM sessions
        UNION ALL
        SELECT 'user_play_session.end_datetime', end_datetime::DATE, received_at FROM sessions
        UNION ALL
        SELECT 'user_plan.start_date', start_date, received_at FROM subscriptions
        UNION ALL
        SELECT 'user_plan.end_date', end_date, received_at FROM subscriptions
        UNION ALL
        SELECT 'user_registration.registration_date', registration_date, received_at
        FROM registrations) dates(column_name, day, received_at)
    WHERE day IS NOT NULL)
GROUP BY column_name
