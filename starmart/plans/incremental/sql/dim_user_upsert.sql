WITH first_lines AS (
    SELECT user_id, line_no,
           1 + (received_at >= DATE '2024-10-01')::INT + (received_at >= DATE '2025-01-01')::INT
               AS first_delivery
    FROM accounts WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY first_delivery, line_no) = 1
), profiles AS (
    FROM registrations
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, line_no DESC) = 1
)
SELECT row_number() OVER (ORDER BY first_delivery, f.line_no) AS user_key, user_id, first_delivery,
       username, email_masked, first_name, last_name
FROM first_lines f LEFT JOIN profiles USING (user_id)
