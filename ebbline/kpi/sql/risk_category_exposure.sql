-- The size of each risk category.
-- Uses: scored_events
SELECT risk_category, count(*) AS events, count(DISTINCT customer_no) AS clients, sum(acct_balance) AS balance
FROM scored_events
GROUP BY ALL
