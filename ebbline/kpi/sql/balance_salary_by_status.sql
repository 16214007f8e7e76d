-- Balance and salary per account status.
-- Uses: reporting_events
SELECT
    account_status,
    count(*) AS events,
    avg(acct_balance) AS mean_balance,
    median(acct_balance) AS median_balance,
    avg(salary) AS mean_salary
FROM reporting_events
GROUP BY ALL
