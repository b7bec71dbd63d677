WITH earlier AS (
    SELECT row_number() OVER (ORDER BY min([a.line_no, r.line_no])) AS old_key,
           a.user_id, username, email_masked, first_name, last_name
    FROM accounts a
    LEFT JOIN (FROM registrations WHERE received_at < DATE '2025-01-01') r
        ON r.user_id IS NOT DISTINCT FROM a.user_id
    WHERE a.received_at < DATE '2025-01-01'
    GROUP BY a.user_id, username, email_masked, first_name, last_name
)
SELECT user_id, max(old_key) AS old_user_key, max(user_key) AS new_user_key,
       CASE WHEN old_user_key IS NULL THEN 'added' WHEN new_user_key IS NULL THEN 'removed'
            WHEN old_user_key = new_user_key THEN 'same' ELSE 'rekeyed' END AS change
FROM (FROM earlier UNION ALL BY NAME FROM dim_user)
GROUP BY user_id, username, email_masked, first_name, last_name
