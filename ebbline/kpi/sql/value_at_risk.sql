-- The balance of churned events in four scopes.
-- Uses: reporting_events
SELECT
    scope,
    count(churn) AS churned,
    sum(acct_balance) AS value_at_risk,
    sum(acct_balance) FILTER (acct_balance > 0) AS positive_part
FROM (VALUES ('total'), ('corporate'), ('high_kyc'), ('deposits')) scopes (scope)
LEFT JOIN reporting_events ON churn = 1 AND CASE scope
    WHEN 'total' THEN true
    WHEN 'corporate' THEN partyclass = 'Corporate'
    WHEN 'high_kyc' THEN score_kyc IN ('H2', 'H3')
    WHEN 'deposits' THEN product_line = 'DEPOSITS'
END
GROUP BY scope
