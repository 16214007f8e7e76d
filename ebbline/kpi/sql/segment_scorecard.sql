-- Churn, retention, time to churn and value at risk per client segment.
-- Uses: reporting_events
SELECT
    partyclass,
    count(*) AS events,
    sum(churn)::BIGINT AS churned,
    100 * churned / count(*) AS churn_pct,
    100 - churn_pct AS retention_pct,
    avg(acct_tenure_days) FILTER (churn = 1) / 365 AS years_to_churn,
    sum(acct_balance) FILTER (churn = 1) AS value_at_risk
FROM reporting_events
GROUP BY partyclass
