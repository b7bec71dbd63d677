SELECT month, channel_name,
       (row_number() OVER (PARTITION BY month, channel_name ORDER BY max(total_score) DESC, user_id))::INT
           AS place,
       user_id, max(total_score) AS best_score
FROM named_sessions
WHERE user_id IS NOT NULL AND total_score IS NOT NULL AND day IS NOT NULL
GROUP BY month, channel_name, user_id
QUALIFY place <= 10
