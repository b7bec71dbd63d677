WITH points AS (
    SELECT channel_name, month, count(play_session_id) AS value,
           row_number() OVER (PARTITION BY channel_name ORDER BY month) AS t
    FROM named_sessions WHERE year(day) = 2024 GROUP BY channel_name, month
)
SELECT p.channel_name, p.month, p.value AS actual, arg_max(q.value, q.t) AS previous,
       greatest(0, regr_slope(q.value, q.t) * p.t + regr_intercept(q.value, q.t)) AS forecast
FROM points p JOIN points q ON q.channel_name IS NOT DISTINCT FROM p.channel_name AND q.t < p.t
WHERE p.t >= 3
GROUP BY p.channel_name, p.month, p.value, p.t
