WITH neighbours AS (
    SELECT user_registration_id, lag(plan_id) OVER in_order AS from_plan_id, plan_id AS to_plan_id,
           cost_amount::DECIMAL(19, 2) - lag(cost_amount) OVER in_order AS difference
    FROM current_periods
    WINDOW in_order AS (PARTITION BY user_registration_id ORDER BY start_date, plan_id)
)
SELECT from_plan_id, to_plan_id, count(*) AS moves, count(DISTINCT user_registration_id) AS registrations,
       count(*) / sum(count(*)) OVER (PARTITION BY from_plan_id) AS share,
       max(difference)::DECIMAL(19, 2) AS cost_change
FROM neighbours WHERE from_plan_id IS NOT NULL GROUP BY 1, 2
