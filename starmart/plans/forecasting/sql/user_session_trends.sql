SELECT user_id, count(*)::INT AS months, sum(value)::BIGINT AS sessions,
       regr_slope(value, t) AS slope, regr_intercept(value, t) AS intercept
FROM (
    SELECT user_id, count(play_session_id) AS value,
           row_number() OVER (PARTITION BY user_id ORDER BY month) AS t
    FROM sessions WHERE user_id IS NOT NULL AND year(day) = 2024 GROUP BY user_id, month)
GROUP BY user_id HAVING count(*) >= 2
