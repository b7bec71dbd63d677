WITH written(column_name, raw) AS (
    SELECT 'user_play_session.start_datetime', start_datetime FROM user_play_session
    UNION ALL SELECT 'user_play_session.end_datetime', end_datetime FROM user_play_session
    UNION ALL SELECT 'user_plan.start_date', start_date FROM user_plan
    UNION ALL SELECT 'user_plan.end_date', end_date FROM user_plan
    UNION ALL SELECT 'user_registration.registration_date', registration_date FROM user_registration
), judged AS (
    SELECT column_name, t.day,
           CASE WHEN v.raw IS NULL OR v.raw IN (FROM markers) THEN 'missing'
                WHEN w.raw IS NULL THEN 'malformed'
                WHEN t.raw IS NULL THEN 'out_of_range' ELSE 'usable' END AS verdict
    FROM written v LEFT JOIN well_formed_times w ON w.raw = v.raw LEFT JOIN times t ON t.raw = v.raw
), audited(column_name) AS (
    VALUES ('user_play_session.start_datetime'), ('user_play_session.end_datetime'),
           ('user_plan.start_date'), ('user_plan.end_date'), ('user_registration.registration_date')
)
SELECT column_name, count(*) FILTER (verdict = 'missing') AS missing,
       count(*) FILTER (verdict = 'malformed') AS malformed,
       count(*) FILTER (verdict = 'out_of_range') AS out_of_range, count(day) AS usable,
       min(day) AS first_date, max(day) AS last_date, count(day) >= 0.95 * count(verdict) AS passed
FROM audited LEFT JOIN judged USING (column_name)
GROUP BY column_name
