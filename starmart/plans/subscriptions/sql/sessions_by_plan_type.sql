WITH held AS (FROM current_periods JOIN owners USING (user_registration_id)),
attributed AS (
    SELECT *, (
        SELECT first(plan_type ORDER BY start_date DESC, plan_id DESC) FROM held h
        WHERE h.user_id = s.user_id AND start_date <= s.day
          AND s.day < coalesce(end_date, DATE '9999-12-31')) AS held_type
    FROM sessions s WHERE play_session_id IS NOT NULL AND year(day) = 2024
)
SELECT month, coalesce(held_type, 'No plan') AS plan_type, count(*) AS sessions,
       count(DISTINCT user_id) AS players, coalesce(sum(played), 0) AS minutes
FROM attributed GROUP BY ALL
