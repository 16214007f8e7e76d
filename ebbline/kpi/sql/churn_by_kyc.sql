-- Churn per compliance score. The rate is rounded half up in whole numbers, where halves are exact.
-- Uses: reporting_events
SELECT
    score_kyc,
    coalesce(list_position(['LR', 'MR', 'H1', 'H2', 'H3'], score_kyc), 6) AS risk_order,
    count(*) AS events,
    sum(churn)::BIGINT AS churned,
    (2000 * churned + count(*)) // (2 * count(*)) / 10 AS churn_pct
FROM reporting_events
GROUP BY score_kyc
