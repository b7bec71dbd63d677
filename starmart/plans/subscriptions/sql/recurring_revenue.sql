WITH charges AS (
    SELECT plan_type, cost_amount, n, (start_date + to_months(n::INT))::DATE AS due
    FROM (SELECT *, unnest(range(datediff('month', start_date, DATE '2025-01-01'))) AS n FROM current_periods)
    WHERE n = 0 OR (due < coalesce(end_date, DATE '9999-12-31') AND (
        plan_type = 'Subscription (Monthly)' OR (plan_type = 'Subscription (Annual)' AND n % 12 = 0)))
)
SELECT strftime(due, '%Y-%m') AS month, plan_type,
       count(*) FILTER (n = 0) AS first_charges, count(*) FILTER (n > 0) AS renewals,
       coalesce(sum(cost_amount) FILTER (n = 0), 0)::DECIMAL(28, 2) AS first_revenue,
       coalesce(sum(cost_amount) FILTER (n > 0), 0)::DECIMAL(28, 2) AS renewal_revenue
FROM charges WHERE year(due) = 2024 GROUP BY ALL
