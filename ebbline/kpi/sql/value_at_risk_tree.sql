-- Value at risk under every combination of segment, product line and compliance score.
-- Uses: reporting_events
SELECT
    grouping(partyclass, product_line, score_kyc)::INTEGER AS rolled_up,
    partyclass, product_line, score_kyc, count(*) AS churned, sum(acct_balance) AS value_at_risk
FROM reporting_events
WHERE churn = 1
GROUP BY CUBE (partyclass, product_line, score_kyc)
HAVING churned > 0
