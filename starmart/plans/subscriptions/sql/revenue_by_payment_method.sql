SELECT month, payment_method_code, count(*) AS subscriptions,
       coalesce(sum(cost_amount), 0)::DECIMAL(28, 2) AS revenue
FROM priced_subscriptions LEFT JOIN payment_methods USING (payment_detail_id)
WHERE year(start_date) = 2024 GROUP BY ALL
