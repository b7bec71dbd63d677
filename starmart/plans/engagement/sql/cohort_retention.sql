WITH plays AS (
    SELECT user_id, day, date_trunc('month', min(day) OVER (PARTITION BY user_id)) AS cohort
    FROM sessions WHERE user_id IS NOT NULL AND day IS NOT NULL
), sizes AS (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM plays GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, datediff('month', cohort, day)::INT AS months_since,
       cohort_users, count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM plays JOIN sizes USING (cohort)
GROUP BY 1, 2, 3
