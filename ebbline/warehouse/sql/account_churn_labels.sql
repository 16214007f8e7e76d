-- Each account's churn label, and whether its events agree on the status.
-- Uses: clean_events, first_account_events
SELECT
    account_no, customer_no, account_status, (account_status = 'Closed')::INTEGER AS churn, events, statuses,
    statuses > 1 AS unstable
FROM first_account_events
JOIN (
    SELECT account_no, count(*) AS events, count(DISTINCT account_status) AS statuses FROM clean_events GROUP BY ALL
) USING (account_no)
