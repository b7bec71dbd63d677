SELECT user_registration_id, plan_id, start_date, payment_method_code,
       payment_method_expiry AS expiry_month,
       if(expiry_month < DATE '2024-12-01', 'expired', 'expiring') AS state, cost_amount
FROM current_periods JOIN payment_methods USING (payment_detail_id)
WHERE start_date <= DATE '2024-12-31' AND (end_date IS NULL OR end_date > DATE '2024-12-31')
  AND expiry_month <= DATE '2025-03-01'
