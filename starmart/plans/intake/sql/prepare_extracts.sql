SELECT 'user_play_session' AS source, count(*) AS row_count FROM user_play_session
UNION ALL SELECT 'user_account', count(*) FROM user_account
UNION ALL SELECT 'user_registration', count(*) FROM user_registration
UNION ALL SELECT 'user_plan', count(*) FROM user_plan
UNION ALL SELECT 'user_payment_detail', count(*) FROM user_payment_detail
UNION ALL SELECT 'plan_catalog', count(*) FROM plan_catalog
UNION ALL SELECT 'plan_payment_frequency', count(*) FROM plan_payment_frequency
UNION ALL SELECT 'channel_code', count(*) FROM channel_code
UNION ALL SELECT 'status_code', count(*) FROM status_code
