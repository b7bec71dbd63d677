WITH players AS (
    SELECT user_id, min(day) AS first_play FROM sessions
    WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY user_id
), payers AS (
    SELECT user_id, min(start_date) AS first_start
    FROM subscriptions JOIN owners USING (user_registration_id) GROUP BY user_id
)
SELECT strftime(first_play, '%Y-%m') AS month, count(*) AS players,
       count(*) FILTER (user_id IN (SELECT user_id FROM owners)) AS registered,
       count(first_start) AS subscribed, median(first_start - first_play) AS median_days
FROM players LEFT JOIN payers USING (user_id) GROUP BY 1
