WITH periods AS (
    SELECT *, date_trunc('month', min(start_date) OVER (PARTITION BY user_registration_id)) AS cohort
    FROM current_periods
), sizes AS (
    SELECT cohort, count(DISTINCT user_registration_id) AS registrations FROM periods GROUP BY cohort
), earned AS (
    SELECT strftime(cohort, '%Y-%m') AS cohort_month,
           datediff('month', cohort, start_date)::INT AS months_since, registrations,
           coalesce(sum(cost_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM periods JOIN sizes USING (cohort) GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DECIMAL(28, 2)
              AS cumulative_revenue,
       cumulative_revenue::DOUBLE / registrations AS value_per_registration
FROM earned
