WITH months AS (
    SELECT d AS opens, d + INTERVAL 1 MONTH AS closes
    FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) days(d)
), states AS (
    SELECT opens, bool_or(start_date <= opens AND (end_date IS NULL OR end_date > opens)) AS before,
           bool_or(start_date <= closes AND (end_date IS NULL OR end_date > closes)) AS after
    FROM months, current_periods GROUP BY opens, user_registration_id
)
SELECT strftime(opens, '%Y-%m') AS month, count(*) FILTER (before) AS active_start,
       count(*) FILTER (after AND NOT before) AS gained, count(*) FILTER (before AND NOT after) AS lost,
       count(*) FILTER (after) AS active_end, lost / nullif(active_start, 0) AS churn_rate
FROM months LEFT JOIN states USING (opens) GROUP BY opens
