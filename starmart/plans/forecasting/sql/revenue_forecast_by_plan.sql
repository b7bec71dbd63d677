SELECT plan_id, printf('2025-%02d', i) AS month, count(*)::INT AS months_observed,
       greatest(0, regr_slope(value, t) * (count(*) + i) + regr_intercept(value, t)) AS forecast_revenue
FROM (
    SELECT plan_id, coalesce(sum(cost_amount), 0) AS value,
           row_number() OVER (PARTITION BY plan_id ORDER BY month) AS t
    FROM priced_subscriptions WHERE year(start_date) = 2024 GROUP BY plan_id, month),
    range(1, 13) steps(i)
GROUP BY plan_id, i HAVING count(*) >= 2
