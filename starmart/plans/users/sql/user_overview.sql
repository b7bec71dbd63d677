WITH counted AS (FROM sessions WHERE play_session_id IS NOT NULL),
owned AS (FROM priced_subscriptions JOIN owners USING (user_registration_id))
SELECT user_id,
       (SELECT count(*) FROM owners WHERE user_id = u.user_id) AS registrations,
       (SELECT count(*) FROM counted WHERE user_id = u.user_id) AS sessions,
       (SELECT coalesce(sum(played), 0) FROM counted WHERE user_id = u.user_id) AS minutes,
       (SELECT min(day) FROM counted WHERE user_id = u.user_id) AS first_play,
       (SELECT max(day) FROM counted WHERE user_id = u.user_id) AS last_play,
       (SELECT channel_code FROM counted WHERE user_id = u.user_id AND channel_code IS NOT NULL
        GROUP BY channel_code ORDER BY count(*) DESC, channel_code LIMIT 1) AS main_channel_code,
       (SELECT count(*) FROM owned WHERE user_id = u.user_id) AS subscriptions,
       (SELECT coalesce(sum(cost_amount), 0)::DECIMAL(28, 2) FROM owned WHERE user_id = u.user_id) AS revenue
FROM (SELECT DISTINCT user_id FROM accounts WHERE user_id IS NOT NULL) u
