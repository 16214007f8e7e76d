-- Churn at event, account and client grain.
-- Uses: reporting_events
SELECT
    count(*) AS events,
    count(*) FILTER (churn = 1) AS churned_events,
    count(*) FILTER (churn = 0) AS active_events,
    count(DISTINCT account_no) AS accounts,
    count(DISTINCT account_no) FILTER (churn = 1) AS churned_accounts,
    count(DISTINCT customer_no) AS clients,
    clients - count(DISTINCT customer_no) FILTER (churn = 0) AS churned_clients,
    100 * avg(churn) AS event_churn_pct,
    100 * churned_accounts / nullif(accounts, 0) AS account_churn_pct,
    100 * churned_clients / nullif(clients, 0) AS client_churn_pct,
    100 * avg(1 - churn) AS retention_pct,
    sum(acct_balance) AS total_balance
FROM reporting_events
