-- Churn, time to churn and value at risk per product line and group.
-- Uses: reporting_events
SELECT
    CASE grouping(product_line, product_group) WHEN 1 THEN 'product_line' WHEN 2 THEN 'product_group' ELSE 'all' END
        AS axis,
    coalesce(product_line, product_group) AS item,
    count(*) AS events,
    count(*) FILTER (churn = 1) AS churned,
    100 * sum(churn) / count(*) AS churn_pct,
    avg(acct_tenure_days) FILTER (churn = 1) / 365 AS years_to_churn,
    sum(acct_balance) FILTER (churn = 1) AS value_at_risk
FROM reporting_events
GROUP BY GROUPING SETS (product_line, product_group, ())
