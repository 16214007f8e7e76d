-- The churned events by whether leaving was the client's choice.
-- Uses: reporting_events, dim_closure
SELECT
    CASE is_voluntary WHEN true THEN 'Volontaire' WHEN false THEN 'Involontaire' ELSE 'Non classifié' END
        AS closure_type,
    count(*) AS churned,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM reporting_events LEFT JOIN dim_closure USING (closure_reason)
WHERE churn = 1
GROUP BY closure_type
