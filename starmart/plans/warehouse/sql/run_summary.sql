SELECT count(*) FILTER (passed) AS checks_passed, count(*) AS checks_run,
       (SELECT count(play_session_id) FROM sessions WHERE year(day) = 2024) AS sessions_2024,
       (SELECT sum(revenue)::DECIMAL(28, 2) FROM monthly_revenue HAVING count(*) >= 2) AS gross_revenue
FROM quality_checks
