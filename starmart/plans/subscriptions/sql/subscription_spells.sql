WITH periods AS (
    SELECT user_registration_id AS holder, plan_id, start_date AS opens,
           coalesce(end_date, DATE '9999-12-31') AS closes
    FROM current_periods WHERE closes > opens
), openings AS (
    SELECT DISTINCT holder, opens FROM periods p
    WHERE NOT EXISTS (FROM periods q WHERE q.holder = p.holder AND q.opens < p.opens AND q.closes >= p.opens)
), marked AS (
    SELECT *, EXISTS (
        FROM periods q
        WHERE q.holder = p.holder AND (q.opens <> p.opens OR q.plan_id <> p.plan_id)
          AND q.opens < p.closes AND p.opens < q.closes) AS doubled
    FROM periods p
)
SELECT p.holder AS user_registration_id, o.opens AS spell_start,
       nullif(max(closes), DATE '9999-12-31') AS spell_end, count(*) AS periods,
       bool_or(doubled) AS has_overlap
FROM marked p ASOF JOIN openings o ON o.holder = p.holder AND p.opens >= o.opens
GROUP BY 1, 2
