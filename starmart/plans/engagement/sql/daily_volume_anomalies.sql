WITH counts AS (
    SELECT channel_name, day, count(*) AS n FROM named_sessions WHERE play_session_id IS NOT NULL GROUP BY ALL
), every_day AS (
    SELECT c.channel_name, d::DATE AS day, coalesce(n, 0) AS sessions
    FROM (SELECT DISTINCT channel_name FROM counts WHERE year(day) = 2024) c
    JOIN range(DATE '2023-12-01', DATE '2025-01-01', INTERVAL 1 DAY) days(d) ON true
    LEFT JOIN counts ON counts.day = d AND counts.channel_name IS NOT DISTINCT FROM c.channel_name
), compared AS (
    SELECT *, avg(sessions) OVER before AS baseline,
           (sessions - baseline) / nullif(round(stddev_samp(sessions) OVER before, 12), 0) AS z_score
    FROM every_day
    WINDOW before AS (PARTITION BY channel_name ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, if(z_score IS NULL, sessions <> baseline, abs(round(z_score, 6)) > 3) AS is_anomaly
FROM compared WHERE year(day) = 2024
