WITH active AS (
    SELECT user_id FROM (
        SELECT user_id FROM user_account WHERE received_at >= DATE '2024-01-01'
        UNION SELECT user_id FROM user_registration WHERE received_at >= DATE '2024-01-01'
        UNION SELECT user_id FROM sessions WHERE day >= DATE '2024-01-01'
        UNION SELECT o.user_id FROM current_periods JOIN owners o USING (user_registration_id)
        WHERE end_date IS NULL OR end_date > greatest(start_date, DATE '2024-01-01'))
    WHERE user_id IS NOT NULL
), unused_methods AS (
    SELECT payment_detail_id FROM user_plan LEFT JOIN owners USING (user_registration_id)
    GROUP BY ALL HAVING bool_and(user_id IS NOT NULL AND user_id NOT IN (FROM active))
), lines(source, line_no, erased, personal) AS (
    SELECT 'user_account', line_no, user_id IS NOT NULL AND user_id NOT IN (FROM active),
           [ip_address, social_media_handle, email]
    FROM user_account
    UNION ALL
    SELECT 'user_registration', line_no, user_id IS NOT NULL AND user_id NOT IN (FROM active),
           [username, email, first_name, last_name]
    FROM user_registration
    UNION ALL
    SELECT 'user_payment_detail', line_no, coalesce(payment_detail_id IN (FROM unused_methods), false),
           [payment_method_value, payment_method_expiry]
    FROM user_payment_detail
)
SELECT source, line_no, erased,
       count(value) FILTER (NOT erased AND value NOT IN (FROM markers))::INT AS personal_values
FROM (SELECT *, unnest(personal) AS value FROM lines)
GROUP BY source, line_no, erased
