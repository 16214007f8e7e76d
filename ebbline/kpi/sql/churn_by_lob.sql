-- Churn per line of business.
-- Uses: reporting_events
SELECT lob, count(*) AS events, sum(churn)::BIGINT AS churned, 100 * churned / count(*) AS churn_pct
FROM reporting_events
GROUP BY lob
