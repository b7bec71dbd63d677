WITH days AS (
    SELECT DISTINCT user_id, day FROM sessions WHERE user_id IS NOT NULL AND day IS NOT NULL
), first_days AS (
    FROM days d WHERE NOT EXISTS (FROM days e WHERE e.user_id = d.user_id AND e.day = d.day - 1)
), runs AS (
    SELECT d.user_id, f.day AS first_day, count(*) AS length
    FROM days d ASOF JOIN first_days f ON f.user_id = d.user_id AND d.day >= f.day
    GROUP BY ALL
)
SELECT user_id, sum(length)::INT AS play_days, count(*)::INT AS streaks, max(length)::INT AS longest_days,
       first(first_day ORDER BY length DESC, first_day) AS longest_start
FROM runs GROUP BY user_id
