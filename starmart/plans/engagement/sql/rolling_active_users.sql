SELECT d::DATE AS day, count(DISTINCT user_id) FILTER (p.day = d) AS active_1d,
       count(DISTINCT user_id) FILTER (p.day > d::DATE - 7) AS active_7d,
       count(DISTINCT user_id) AS active_30d, active_1d / nullif(active_30d, 0) AS stickiness
FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) days(d)
LEFT JOIN (SELECT DISTINCT user_id, day FROM sessions) p ON p.day BETWEEN d::DATE - 29 AND d::DATE
GROUP BY d
