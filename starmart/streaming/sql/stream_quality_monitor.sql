SELECT received_at::DATE AS day, count(*) AS row_count, count(start_datetime) AS dated_rows,
       count(channel_key) AS channel_rows,
       count(*) FILTER (received_at > start_instant + INTERVAL 24 HOUR) AS late_rows,
       dated_rows >= 0.95 * row_count AS coverage_passed, channel_rows >= 0.95 * row_count AS channel_passed
FROM named_sessions GROUP BY 1
