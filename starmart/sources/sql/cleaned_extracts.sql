-- The extracts after cleaning, as common table expressions.
markers(marker) AS (VALUES (''), ('NA'), ('N/A'), ('NULL'), ('null'), ('NaN'), ('None')),
time_parts AS (
    SELECT raw, unnest(regexp_extract(
        trim(raw, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?(?:(Z)|([+-])(\d\d):(\d\d))?)?$',
        ['ymd', 'h', 'm', 's', 'fraction', 'zulu', 'sign', 'zone_h', 'zone_m']))
    FROM (
        SELECT unnest([start_datetime, end_datetime]) AS raw FROM user_play_session
        UNION SELECT unnest([start_date, end_date]) FROM user_plan
        UNION SELECT registration_date FROM user_registration)
),
time_numbers AS (
    SELECT raw, try_cast(ymd AS DATE) AS day, rpad(fraction, 6, '0')::BIGINT AS micros,
           ('0' || h)::BIGINT AS h, ('0' || m)::BIGINT AS m, ('0' || s)::BIGINT AS s,
           ('0' || zone_m)::INT AS zone_m,
           CASE WHEN zulu = 'Z' THEN 0
                WHEN sign <> '' THEN (sign || '1')::INT * (zone_h::INT * 60 + zone_m::INT) END AS zone
    FROM time_parts
    WHERE ymd NOT LIKE '0000%'
),
well_formed_times AS (
    SELECT raw, day, zone,
           day::TIMESTAMP + to_microseconds(((h * 60 + m) * 60 + s) * 1000000 + micros) AS wall
    FROM time_numbers
    WHERE day IS NOT NULL AND h < 24 AND m < 60 AND s < 60
      AND zone_m < 60 AND abs(coalesce(zone, 0)) <= 18 * 60
),
times AS (
    SELECT *, wall - to_minutes(coalesce(zone, 0)) AS instant
    FROM well_formed_times
    WHERE day BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
),
sessions AS (
    SELECT play_session_id, user_id, a.wall AS start_datetime, b.wall AS end_datetime,
           if(s.channel_code IN (FROM markers), NULL, s.channel_code) AS channel_code,
           if(s.status_code IN (FROM markers), NULL, s.status_code) AS status_code,
           total_score, received_at, a.instant AS start_instant, a.day AS day,
           strftime(a.day, '%Y-%m') AS month,
           if(a.zone IS NULL OR b.zone IS NULL,
              epoch_us(b.wall) - epoch_us(a.wall),
              epoch_us(b.instant) - epoch_us(a.instant)) AS micros_long,
           micros_long / 6e7 AS duration_minutes,
           if(micros_long >= 0, duration_minutes, NULL) AS played
    FROM user_play_session s
    LEFT JOIN times a ON a.raw = s.start_datetime
    LEFT JOIN times b ON b.raw = s.end_datetime
),
accounts AS (
    SELECT * REPLACE (
        if(ip_address IN (FROM markers), NULL, ip_address) AS ip_address,
        if(social_media_handle IN (FROM markers), NULL, social_media_handle) AS social_media_handle,
        if(email IN (FROM markers), NULL, email) AS email)
    FROM user_account
),
unmasked_registrations AS (
    SELECT r.* REPLACE (
        if(username IN (FROM markers), NULL, username) AS username,
        if(email IN (FROM markers), NULL, email) AS email,
        if(first_name IN (FROM markers), NULL, first_name) AS first_name,
        if(last_name IN (FROM markers), NULL, last_name) AS last_name,
        t.day AS registration_date), strpos(email, '@') - 1 AS n
    FROM user_registration r LEFT JOIN times t ON t.raw = r.registration_date
),
registrations AS (
    SELECT * EXCLUDE (n),
           CASE WHEN n < 1 THEN email
                WHEN n < 3 THEN repeat('*', n) || email[n + 1:]
                ELSE email[1] || repeat('*', n - 2) || email[n:] END AS email_masked
    FROM unmasked_registrations
),
subscriptions AS (
    SELECT p.* REPLACE (a.day AS start_date, b.day AS end_date)
    FROM user_plan p
    LEFT JOIN times a ON a.raw = p.start_date
    LEFT JOIN times b ON b.raw = p.end_date
),
payment_details AS (
    SELECT line_no, payment_detail_id,
           if(payment_method_code IN (FROM markers), NULL, payment_method_code) AS payment_method_code,
           if(payment_method_value IN (FROM markers), NULL, payment_method_value) AS payment_method_value,
           if(regexp_full_match(expiry, '\d\d/\d\d'), try_strptime(expiry, '%m/%y')::DATE, NULL)
               AS payment_method_expiry
    FROM (SELECT *, trim(payment_method_expiry, ' ') AS expiry FROM user_payment_detail)
),
plans AS (
    SELECT line_no, plan_id,
           if(payment_frequency_code IN (FROM markers), NULL, payment_frequency_code)
               AS payment_frequency_code,
           if(regexp_full_match(cost_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
              try_cast(round(try_cast(trim(cost_amount) AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)),
              NULL) AS cost_amount
    FROM plan_catalog
),
code_lines AS (
    SELECT list, line_no, if(code IN (FROM markers), NULL, code) AS code,
           if(english IN (FROM markers), NULL, english) AS english,
           if(french IN (FROM markers), NULL, french) AS french
    FROM (
        SELECT 'frequency', * FROM plan_payment_frequency
        UNION ALL SELECT 'channel', * FROM channel_code
        UNION ALL SELECT 'status', * FROM status_code) lines(list, line_no, code, english, french)
),
frequencies AS (SELECT * EXCLUDE (list) FROM code_lines WHERE list = 'frequency'),
channels AS (SELECT * EXCLUDE (list) FROM code_lines WHERE list = 'channel'),
statuses AS (SELECT * EXCLUDE (list) FROM code_lines WHERE list = 'status')
