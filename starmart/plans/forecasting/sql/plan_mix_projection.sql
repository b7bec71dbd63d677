WITH RECURSIVE month_ends AS (
    SELECT n, (DATE '2024-01-01' + to_months(n::INT))::DATE - 1 AS day FROM range(13) steps(n)
), states AS (
    SELECT user_registration_id, n,
           coalesce(first(plan_type ORDER BY start_date DESC, plan_id DESC)
                    FILTER (end_date IS NULL OR end_date > day), 'No plan') AS state
    FROM current_periods JOIN month_ends ON start_date <= day GROUP BY 1, 2
), seen_moves AS (
    SELECT a.state AS source, b.state AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS chance
    FROM states a JOIN states b ON b.user_registration_id = a.user_registration_id AND b.n = a.n + 1
    GROUP BY 1, 2
), moves AS (
    FROM seen_moves
    UNION ALL SELECT DISTINCT state, state, (state NOT IN (SELECT source FROM seen_moves))::INT FROM states
), mix(step, state, size) AS (
    SELECT 0, state, (count(*) FILTER (n = 12))::DOUBLE FROM states GROUP BY state
    UNION ALL
    SELECT step + 1, target, sum(size * chance) FROM mix JOIN moves ON source = state
    WHERE step < 12 GROUP BY 1, 2
)
SELECT printf('2025-%02d', step) AS month, state AS plan_type, size AS expected_registrations
FROM mix WHERE step > 0
