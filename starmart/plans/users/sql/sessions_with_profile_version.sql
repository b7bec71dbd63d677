WITH arrivals AS (
    SELECT *, [username, email_masked, first_name, last_name] AS profile
    FROM registrations WHERE user_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, received_at)
), changes AS (
    FROM arrivals QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY received_at)
), history AS (
    SELECT user_id, username, email_masked, (row_number() OVER in_order)::INT AS version,
           received_at AS valid_from, lead(received_at) OVER in_order AS valid_to
    FROM changes WINDOW in_order AS (PARTITION BY user_id ORDER BY received_at)
)
SELECT play_session_id AS play_session_key, s.user_id, received_at, start_instant, version, username, email_masked,
       CASE WHEN start_instant IS NULL THEN 'no start'
            WHEN s.user_id IS NULL OR s.user_id NOT IN (SELECT user_id FROM history) THEN 'no profile'
            WHEN version IS NULL THEN 'before profile'
            ELSE 'matched' END AS link_state
FROM sessions s LEFT JOIN history h
  ON h.user_id = s.user_id AND start_instant >= valid_from AND start_instant < coalesce(valid_to, 'infinity')
