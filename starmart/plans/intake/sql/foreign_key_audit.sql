SELECT *, matched_rows >= 0.95 * row_count AS passed FROM (
    SELECT 'user_play_session.user_id', count(*), count(*) - count(user_id),
           count(*) FILTER (user_id IN (SELECT user_id FROM accounts)) FROM sessions
    UNION ALL SELECT 'user_play_session.channel_code', count(*), count(*) - count(channel_code),
           count(channel_key) FROM named_sessions
    UNION ALL SELECT 'user_play_session.status_code', count(*), count(*) - count(status_code),
           count(status_key) FROM named_sessions
    UNION ALL SELECT 'user_registration.user_id', count(*), count(*) - count(user_id),
           count(*) FILTER (user_id IN (SELECT user_id FROM accounts)) FROM registrations
    UNION ALL SELECT 'user_plan.user_registration_id', count(*), count(*) - count(user_registration_id),
           count(*) FILTER (user_registration_id IN (SELECT user_registration_id FROM registrations))
           FROM subscriptions
    UNION ALL SELECT 'user_plan.payment_detail_id', count(*), count(*) - count(payment_detail_id),
           count(*) FILTER (payment_detail_id IN (SELECT payment_detail_id FROM payment_details))
           FROM subscriptions
    UNION ALL SELECT 'user_plan.plan_id', count(*), count(*) - count(plan_id), count(plan_key)
           FROM priced_subscriptions
    UNION ALL SELECT 'plan_catalog.payment_frequency_code', count(*),
           count(*) - count(payment_frequency_code),
           count(*) FILTER (EXISTS (FROM frequencies WHERE code IS NOT DISTINCT FROM payment_frequency_code))
           FROM plans) links(link, row_count, null_rows, matched_rows)
