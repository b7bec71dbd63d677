SELECT strftime(first_day, '%Y-%m') AS month,
       coalesce(sum(a), 0)::DECIMAL(28, 2) AS opening,
       coalesce(sum(b) FILTER (a IS NULL), 0)::DECIMAL(28, 2) AS gained,
       coalesce(sum(b - a) FILTER (b > a), 0)::DECIMAL(28, 2) AS upgraded,
       coalesce(sum(a - b) FILTER (b < a), 0)::DECIMAL(28, 2) AS downgraded,
       coalesce(sum(a) FILTER (b IS NULL), 0)::DECIMAL(28, 2) AS lost,
       (opening + gained + upgraded - downgraded - lost)::DECIMAL(28, 2) AS closing
FROM (
    SELECT first_day,
           sum(yearly) FILTER (start_date <= first_day AND first_day < until) AS a,
           sum(yearly) FILTER (start_date <= next_first AND next_first < until) AS b
    FROM (SELECT *, coalesce(end_date, 'infinity') AS until,
                 coalesce(cost_amount, 0)::DECIMAL(28, 2) * CASE plan_type
                     WHEN 'Subscription (Monthly)' THEN 12
                     WHEN 'Subscription (Annual)' THEN 1 END AS yearly
          FROM current_periods),
         (SELECT make_date(2024, m, 1) AS first_day, first_day + INTERVAL 1 MONTH AS next_first
          FROM range(1, 13) months(m))
    GROUP BY user_registration_id, first_day)
GROUP BY first_day
