-- The dashboard's age, status, product and closure panels under its default filters.
-- Uses: client_features, reporting_events, dim_closure
WITH passing AS (
    FROM client_features WHERE partyclass IN ('Retail', 'Elite', 'Corporate') AND score_kyc IN ('LR', 'MR', 'H1')
),
aged AS (
    SELECT churn, age, min(age) OVER () AS youngest, max(age) OVER () - youngest AS span
    FROM passing
    WHERE age IS NOT NULL
),
binned AS (SELECT *, if(span = 0, 0, least(30 * (age - youngest) // span, 29)) AS bin FROM aged),
their_events AS (
    FROM reporting_events SEMI JOIN passing USING (customer_no) LEFT JOIN dim_closure USING (closure_reason)
),
everyone (panel, item, churn, age_from, age_to, balance) AS (
    SELECT 'age', bin::VARCHAR, churn, youngest + bin * span / 30, youngest + (bin + 1) * span / 30, NULL FROM binned
    UNION ALL SELECT 'account_status', account_status, churn, NULL, NULL, acct_balance FROM their_events
    UNION ALL SELECT 'product_line', product_line, churn, NULL, NULL, NULL FROM their_events
    UNION ALL SELECT
        'closure_type',
        CASE is_voluntary WHEN true THEN 'Volontaire' WHEN false THEN 'Involontaire' ELSE 'Non classifié' END,
        churn, NULL, NULL, NULL
    FROM their_events
    WHERE churn = 1
)
SELECT
    panel, item, count(*) AS members, sum(churn)::BIGINT AS churned, 100 * churned / members AS churn_pct,
    age_from, age_to, avg(balance) AS mean_balance, median(balance) AS median_balance
FROM everyone
GROUP BY panel, item, age_from, age_to
