-- The calendar dimension.
-- Uses: clean_events
WITH days AS (
    SELECT unnest(generate_series(min(day), greatest(max(day), DATE '2026-06-24'), INTERVAL 1 DAY))::DATE AS full_date
    FROM clean_events UNPIVOT (day FOR field IN (COLUMNS('date')))
)
SELECT
    printf('DATE_%0*d', length((count(*) OVER ())::VARCHAR), row_number() OVER (ORDER BY full_date)) AS date_key,
    full_date,
    year(full_date)::INTEGER AS year,
    quarter(full_date)::INTEGER AS quarter,
    month(full_date)::INTEGER AS month
FROM days
