WITH charges AS (
    SELECT plan_type, coalesce(cost_amount, 0) AS amount, (start_date + to_months(n::INT))::DATE AS due,
           CASE plan_type WHEN 'Subscription (Monthly)' THEN 1 WHEN 'Subscription (Annual)' THEN 12 END AS term,
           coalesce((start_date + to_months((n + term)::INT))::DATE, due + 1) AS paid_until
    FROM (SELECT *, unnest(range(datediff('month', start_date, DATE '2025-01-01'))) AS n FROM current_periods)
    WHERE n = 0 OR (due < coalesce(end_date, DATE '9999-12-31') AND n % term = 0)
), months AS (
    SELECT make_date(2024, m::INT, 1) AS opens, (opens + INTERVAL 1 MONTH)::DATE AS closes FROM range(1, 13) t(m)
), totals AS (
    SELECT strftime(opens, '%Y-%m') AS month, plan_type,
           fsum(if(due < opens, amount::DOUBLE * greatest(paid_until - opens, 0) / (paid_until - due), 0)) AS deferred_start,
           sum(if(due >= opens AND due < closes, amount, 0))::DECIMAL(28, 2) AS billed,
           fsum(amount::DOUBLE * greatest(least(paid_until, closes) - greatest(due, opens), 0) / (paid_until - due)) AS earned,
           fsum(if(due < closes, amount::DOUBLE * greatest(paid_until - closes, 0) / (paid_until - due), 0)) AS deferred_end
    FROM charges, months GROUP BY ALL
)
SELECT * REPLACE (
    if(abs(deferred_start) <= 1e-6, 0, deferred_start) AS deferred_start,
    if(abs(earned) <= 1e-6, 0, earned) AS earned,
    if(abs(deferred_end) <= 1e-6, 0, deferred_end) AS deferred_end)
FROM totals
