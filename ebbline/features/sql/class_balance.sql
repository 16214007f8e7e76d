-- The sizes of the two churn classes.
-- Uses: client_features
SELECT
    *,
    100 * clients / sum(clients) OVER () AS share_pct,
    CASE WHEN count(*) OVER () = 2 THEN max(clients) OVER () / min(clients) OVER () END AS imbalance_ratio,
    sum(clients * (1 - churn)) OVER () / sum(clients) OVER () AS baseline_accuracy
FROM (SELECT churn, count(*) AS clients FROM client_features GROUP BY churn)
