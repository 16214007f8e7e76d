-- Churn with and without a complete client file.
-- Uses: reporting_events
SELECT
    count(*) AS events,
    count(*) FILTER (completed_file = 'YES') AS complete_events,
    100 * complete_events / nullif(count(*), 0) AS complete_pct,
    100 * avg(churn) FILTER (completed_file = 'YES') AS churn_pct_complete,
    100 * avg(churn) FILTER (completed_file IS DISTINCT FROM 'YES') AS churn_pct_incomplete
FROM reporting_events
