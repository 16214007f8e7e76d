-- Client churn where a feature is missing and where it is present.
-- Uses: reporting_events
WITH clients AS (
    SELECT min(churn) AS churn, count(COLUMNS('^(acct_balance|salary|acct_tenure_days)$')) = 0 AS "\0"
    FROM reporting_events
    WHERE customer_no IS NOT NULL
    GROUP BY customer_no
)
SELECT
    feature,
    count(*) FILTER (missing) AS missing_clients,
    count(*) FILTER (NOT missing) AS present_clients,
    100 * avg(churn) FILTER (missing) AS churn_pct_missing,
    100 * avg(churn) FILTER (NOT missing) AS churn_pct_present
FROM unnest(['acct_balance', 'salary', 'acct_tenure_days']) features (feature)
LEFT JOIN (FROM clients UNPIVOT (missing FOR feature IN (acct_balance, salary, acct_tenure_days))) USING (feature)
GROUP BY feature
