-- The cleaned salaries, held down to their 99th percentile.
-- Uses: clean_events
SELECT row_no, salary, cap, if(salary > cap, cap, salary) AS capped_salary, coalesce(salary > cap, false) AS was_capped
FROM (SELECT row_no, salary, (SELECT quantile_cont(salary, 0.99) FROM clean_events) AS cap FROM clean_events)
