-- The headline rates from each event's own values, and from its account and client.
-- Uses: clean_events, reporting_events
WITH routes AS (
    SELECT 'direct' AS route, (account_status = 'Closed')::INTEGER AS churn, partyclass, product_line, score_kyc
    FROM clean_events
    UNION ALL
    SELECT 'star', churn, partyclass, product_line, score_kyc FROM reporting_events
),
rates AS (
    SELECT route, axis, item, count(*) AS n, (2000 * sum(churn) + n) // (2 * n) / 10 AS pct
    FROM (SELECT *, NULL::VARCHAR AS "all" FROM routes)
    UNPIVOT INCLUDE NULLS (item FOR axis IN ("all", partyclass, product_line, score_kyc))
    GROUP BY route, axis, item
)
SELECT
    axis,
    item,
    max(if(route = 'direct', n, 0)) AS direct_events,
    max(pct) FILTER (route = 'direct') AS direct_pct,
    max(if(route = 'star', n, 0)) AS star_events,
    max(pct) FILTER (route = 'star') AS star_pct,
    direct_events = star_events AND direct_pct IS NOT DISTINCT FROM star_pct AS agrees
FROM rates
GROUP BY axis, item
