WITH repeats(key_name, sizes) AS (
    SELECT 'user_play_session.play_session_id', ARRAY(SELECT count(*) FROM sessions GROUP BY play_session_id)
    UNION ALL SELECT 'user_account.user_id', ARRAY(SELECT count(*) FROM accounts GROUP BY user_id)
    UNION ALL SELECT 'user_registration.user_registration_id',
        ARRAY(SELECT count(*) FROM registrations GROUP BY user_registration_id)
    UNION ALL SELECT 'user_payment_detail.payment_detail_id',
        ARRAY(SELECT count(*) FROM payment_details GROUP BY payment_detail_id)
    UNION ALL SELECT 'plan_catalog.plan_id', ARRAY(SELECT count(*) FROM plans GROUP BY plan_id)
    UNION ALL SELECT 'plan_payment_frequency.payment_frequency_code',
        ARRAY(SELECT count(*) FROM frequencies GROUP BY code)
    UNION ALL SELECT 'channel_code.play_session_channel_code',
        ARRAY(SELECT count(*) FROM channels GROUP BY code)
    UNION ALL SELECT 'status_code.play_session_status_code',
        ARRAY(SELECT count(*) FROM statuses GROUP BY code)
)
SELECT key_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_values,
       count(*) FILTER (n > 1) AS repeated_values, coalesce(max(n), 0) AS max_repeats,
       max_repeats < 2 AS passed
FROM (SELECT key_name, unnest(list_append(sizes, NULL)) AS n FROM repeats)
GROUP BY key_name
