WITH spans AS (
    SELECT user_id, start_instant AS opens, start_instant + to_microseconds(greatest(micros_long, 0)) AS closes
    FROM sessions WHERE user_id IS NOT NULL AND day IS NOT NULL
), marked AS (
    SELECT *, coalesce(opens - INTERVAL 30 MINUTE > max(closes) OVER (
        PARTITION BY user_id ORDER BY opens ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_first
    FROM spans
)
SELECT user_id, min(opens) AS visit_start, max(closes) AS visit_end, count(*) AS row_count
FROM (SELECT *, sum(is_first::INT) OVER (PARTITION BY user_id ORDER BY opens) AS visit FROM marked)
GROUP BY user_id, visit
