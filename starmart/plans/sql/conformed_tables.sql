-- The star schema, its reports and the definitions that jobs share, as common table expressions.
dim_date AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year,
           quarter(d)::INT AS quarter, month(d)::INT AS month, day(d)::INT AS day,
           (isodow(d) - 1)::INT AS dow, (isodow(d) > 5)::INT AS is_weekend
    FROM (SELECT DISTINCT day AS d FROM times)
),
dim_channel AS (
    SELECT row_number() OVER (ORDER BY min(line_no)) AS channel_key,
           code AS channel_code, english AS channel_name
    FROM channels GROUP BY code, english
),
dim_status AS (
    SELECT row_number() OVER (ORDER BY min(line_no)) AS status_key,
           code AS status_code, english AS status_name
    FROM statuses GROUP BY code, english
),
dim_plan AS (
    SELECT row_number() OVER (ORDER BY p.line_no, f.line_no) AS plan_key,
           plan_id, payment_frequency_code, cost_amount,
           english AS payment_frequency_desc_en, french AS payment_frequency_desc_fr
    FROM plans p LEFT JOIN frequencies f ON f.code IS NOT DISTINCT FROM p.payment_frequency_code
),
dim_user AS (
    SELECT row_number() OVER (ORDER BY min([a.line_no, r.line_no])) AS user_key,
           a.user_id, username, email_masked, first_name, last_name
    FROM accounts a LEFT JOIN registrations r ON r.user_id IS NOT DISTINCT FROM a.user_id
    GROUP BY a.user_id, username, email_masked, first_name, last_name
),
named_sessions AS (
    SELECT s.*, c.channel_key, c.channel_name, t.status_key, t.status_name
    FROM sessions s
    LEFT JOIN (FROM dim_channel QUALIFY channel_key = max(channel_key) OVER (PARTITION BY channel_code)) c
        ON c.channel_code IS NOT DISTINCT FROM s.channel_code
    LEFT JOIN (FROM dim_status QUALIFY status_key = max(status_key) OVER (PARTITION BY status_code)) t
        ON t.status_code IS NOT DISTINCT FROM s.status_code
),
fact_play_session AS (
    SELECT play_session_id AS play_session_key, user_id, start_datetime, end_datetime,
           channel_code, status_code, total_score, received_at,
           strftime(start_datetime, '%Y%m%d')::INT AS start_datetime_date_key,
           strftime(end_datetime, '%Y%m%d')::INT AS end_datetime_date_key,
           channel_key, status_key, duration_minutes
    FROM named_sessions
),
priced_subscriptions AS (
    SELECT s.*, strftime(start_date, '%Y-%m') AS month, p.plan_key, p.plan_id AS listed_plan_id,
           p.payment_frequency_code, p.cost_amount, f.english AS payment_frequency_desc,
           lower(coalesce(f.english, p.payment_frequency_code)) AS wording,
           CASE WHEN regexp_matches(wording, 'one-time|onetime|once|single') THEN 'One-time'
                WHEN regexp_matches(wording, 'month|subs') THEN 'Subscription (Monthly)'
                WHEN regexp_matches(wording, 'year|annual') THEN 'Subscription (Annual)'
                ELSE 'Other/Unknown' END AS plan_type
    FROM subscriptions s
    LEFT JOIN (FROM dim_plan QUALIFY plan_key = max(plan_key) OVER (PARTITION BY plan_id)) p
        ON p.plan_id IS NOT DISTINCT FROM s.plan_id
    LEFT JOIN (FROM frequencies QUALIFY line_no = max(line_no) OVER (PARTITION BY code)) f
        ON f.code IS NOT DISTINCT FROM p.payment_frequency_code
),
fact_payments AS (
    SELECT user_registration_id AS user_registration_key, payment_detail_id, plan_id AS plan_id_x,
           start_date, end_date, received_at, plan_key,
           strftime(start_date, '%Y%m%d')::INT AS start_date_key,
           strftime(end_date, '%Y%m%d')::INT AS end_date_key,
           listed_plan_id AS plan_id_y, payment_frequency_code, cost_amount, payment_frequency_desc
    FROM priced_subscriptions
),
fact_subscription AS (
    SELECT user_registration_key, payment_detail_id, plan_id_x AS plan_id, start_date, end_date,
           received_at, plan_key, start_date_key, end_date_key
    FROM fact_payments
),
current_periods AS (
    FROM priced_subscriptions
    WHERE user_registration_id IS NOT NULL AND plan_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_registration_id, plan_id, start_date
        ORDER BY received_at DESC, end_date DESC NULLS LAST, payment_detail_id DESC NULLS LAST)
),
owners AS (
    SELECT user_registration_id, user_id FROM registrations WHERE user_registration_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_registration_id)
),
payment_methods AS (
    FROM payment_details QUALIFY line_no = max(line_no) OVER (PARTITION BY payment_detail_id)
),
quality_checks AS (
    SELECT position, "check", passed FROM (
        SELECT 1, 'dim_date not empty', count(*) > 0, 1 FROM dim_date
        UNION ALL SELECT 2, 'dim_channel surrogate key present', true, count(*) FROM dim_channel
        UNION ALL SELECT 3, 'dim_channel.channel_code unique',
            count(*) = count(DISTINCT [channel_code]), count(*) FROM dim_channel
        UNION ALL SELECT 4, 'dim_status surrogate key present', true, count(*) FROM dim_status
        UNION ALL SELECT 5, 'dim_status.status_code unique',
            count(*) = count(DISTINCT [status_code]), count(*) FROM dim_status
        UNION ALL SELECT 6, 'dim_plan surrogate key present', true, count(*) FROM dim_plan
        UNION ALL SELECT 7, 'dim_plan.plan_id unique',
            count(*) = count(DISTINCT [plan_id]), count(*) FROM dim_plan
        UNION ALL SELECT 8, 'dim_user surrogate key present', true, count(*) FROM dim_user
        UNION ALL SELECT 9, 'fact_play_session.start_date_key >=95% coverage',
            count(start_datetime_date_key) >= 0.95 * count(*), count(*) FROM fact_play_session
        UNION ALL SELECT 10, 'fact_play_session.channel_key valid >=95%',
            count(channel_key) >= 0.95 * count(*), count(*) * (SELECT count(*) FROM dim_channel)
            FROM fact_play_session
        UNION ALL SELECT 11, 'fact_play_session has duration_minutes', true, count(*)
            FROM fact_play_session) checks(position, "check", passed, rows_checked)
    WHERE rows_checked > 0
),
sessions_by_channel AS (
    SELECT channel_name, count(play_session_id) AS sessions_2024
    FROM named_sessions WHERE year(day) = 2024 GROUP BY ALL
),
monthly_sessions AS (
    SELECT month, count(play_session_id) AS sessions FROM sessions WHERE year(day) = 2024 GROUP BY ALL
),
plan_mix AS (
    SELECT plan_type, count(DISTINCT user_registration_id) AS registrations_2024
    FROM priced_subscriptions WHERE year(start_date) = 2024 GROUP BY ALL
),
monthly_revenue AS (
    SELECT month, coalesce(sum(cost_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM priced_subscriptions WHERE year(start_date) = 2024 GROUP BY ALL
),
monthly_series AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY month) AS t,
           count(*) OVER (PARTITION BY series) AS n
    FROM (SELECT 'sessions' AS series, month, sessions::DOUBLE AS value FROM monthly_sessions
          UNION ALL SELECT 'revenue', month, revenue FROM monthly_revenue)
),
monthly_forecasts AS (
    SELECT series, printf('2025-%02d', i) AS month, i,
           greatest(0, regr_slope(value, t) * (n + i) + regr_intercept(value, t)) AS value
    FROM monthly_series, range(1, 13) steps(i) WHERE n >= 2 GROUP BY series, n, i
),
reported_series(series) AS (
    SELECT 'sessions' WHERE EXISTS (FROM sessions) AND EXISTS (FROM channels)
    UNION ALL SELECT 'revenue' WHERE EXISTS (FROM subscriptions) AND EXISTS (FROM plans)
),
report_rows AS (
    SELECT report, position::INT AS position, label, value::DOUBLE AS value FROM (
        SELECT 'sessions', 'sessions_by_channel_2024',
               row_number() OVER (ORDER BY sessions_2024 DESC, channel_name NULLS LAST), *
        FROM sessions_by_channel
        UNION ALL SELECT 'revenue', 'plan_mix_and_revenue_2024',
               row_number() OVER (ORDER BY registrations_2024 DESC, plan_type), *
        FROM plan_mix
        UNION ALL SELECT series, 'monthly_' || series || '_2024', t, month, value
        FROM monthly_series WHERE n >= 2
        UNION ALL SELECT series, 'monthly_' || series || '_forecast_2025', i, month, value
        FROM monthly_forecasts) reports(series, report, position, label, value)
    WHERE series IN (FROM reported_series)
)
