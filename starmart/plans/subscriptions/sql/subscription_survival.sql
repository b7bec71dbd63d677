WITH lengths AS (
    SELECT plan_type, coalesce(end_date <= DATE '2025-01-01', false) AS has_ended,
           (if(has_ended, end_date, DATE '2025-01-01') - start_date)::INT AS length
    FROM current_periods
    WHERE start_date < DATE '2025-01-01' AND (end_date IS NULL OR end_date > start_date)
), steps AS (
    SELECT e.plan_type, days, count(*) AS at_risk, count(*) FILTER (has_ended AND length = days) AS ended
    FROM (SELECT DISTINCT plan_type, length AS days FROM lengths WHERE has_ended) e
    JOIN lengths l ON l.plan_type = e.plan_type AND length >= days
    GROUP BY 1, 2
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY plan_type ORDER BY days) AS survival FROM steps
