SELECT * FROM plan_mix ORDER BY registrations_2024 DESC, plan_type
