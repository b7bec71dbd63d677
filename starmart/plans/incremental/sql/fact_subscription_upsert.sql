SELECT user_registration_id AS user_registration_key, plan_id, start_date, end_date,
       payment_detail_id, received_at
FROM current_periods
