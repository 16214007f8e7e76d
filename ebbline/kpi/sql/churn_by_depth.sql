-- Churn per number of accounts that the client holds.
-- Uses: reporting_events
WITH depths AS (
    SELECT
        nb_accounts,
        CASE
            WHEN nb_accounts IS NULL THEN 'Inconnu'
            WHEN nb_accounts = 1 THEN '1 produit'
            WHEN nb_accounts < 5 THEN nb_accounts || ' produits'
            ELSE '5+ produits'
        END AS bucket,
        count(*) AS events,
        sum(churn)::BIGINT AS churned
    FROM reporting_events
    GROUP BY nb_accounts
)
SELECT
    *,
    100 * churned / events AS churn_pct,
    100 * sum(churned) OVER (PARTITION BY bucket) / sum(events) OVER (PARTITION BY bucket) AS bucket_churn_pct
FROM depths
