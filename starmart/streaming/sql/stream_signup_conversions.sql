SELECT DISTINCT user_registration_id, registration_date, plan_id, start_date,
       (start_date - registration_date)::INT AS days_to_start
FROM registrations JOIN subscriptions USING (user_registration_id)
WHERE days_to_start BETWEEN 0 AND 7
