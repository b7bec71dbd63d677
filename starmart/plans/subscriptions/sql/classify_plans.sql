SELECT user_registration_id, plan_id, start_date, payment_frequency_code, payment_frequency_desc, plan_type
FROM priced_subscriptions
