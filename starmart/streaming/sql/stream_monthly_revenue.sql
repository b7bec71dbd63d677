SELECT month, plan_type, count(*) AS periods, coalesce(sum(cost_amount), 0)::DECIMAL(28, 2) AS revenue
FROM current_periods GROUP BY ALL
