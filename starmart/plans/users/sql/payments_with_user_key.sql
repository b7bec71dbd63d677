SELECT user_registration_id AS user_registration_key, plan_id, start_date, cost_amount, user_id,
       (SELECT max(user_key) FROM dim_user d WHERE d.user_id = o.user_id) AS user_key
FROM priced_subscriptions LEFT JOIN owners o USING (user_registration_id)
