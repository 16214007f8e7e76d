-- Churn per closure reason, branch and region.
-- Uses: reporting_events
SELECT axis, item, count(*) AS events, sum(churn)::BIGINT AS churned, 100 * churned / count(*) AS churn_pct
FROM (SELECT churn, closure_reason, branch, NULL::VARCHAR AS region FROM reporting_events)
UNPIVOT INCLUDE NULLS (item FOR axis IN (closure_reason, branch, region))
GROUP BY axis, item
