-- The branch figures once every row has arrived.
-- Uses: first_account_events
SELECT
    branch,
    count(*) AS accounts,
    count(*) FILTER (account_status = 'Closed') AS churned,
    100 * churned / accounts AS churn_pct
FROM first_account_events
GROUP BY branch
