WITH arrivals AS (
    SELECT *, [username, email_masked, first_name, last_name] AS profile
    FROM registrations WHERE user_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, received_at)
), changes AS (
    FROM arrivals QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY received_at)
)
SELECT user_id, (row_number() OVER in_order)::INT AS version, username, email_masked, first_name, last_name,
       received_at AS valid_from, lead(received_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY user_id ORDER BY received_at)
