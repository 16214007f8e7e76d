-- The dashboard's panels under its default filters.
-- Uses: client_features
WITH passing AS (
    SELECT * REPLACE (churn::VARCHAR AS churn, nullif(industry, '9000') AS industry), churn AS churned
    FROM client_features
    WHERE partyclass IN ('Retail', 'Elite', 'Corporate') AND score_kyc IN ('LR', 'MR', 'H1')
),
items AS (
    SELECT panel, item, count(*) AS clients, 100 * sum(churned) / count(*) AS churn_pct, avg(salary) AS mean_salary
    FROM passing UNPIVOT (item FOR panel IN (partyclass, score_kyc, lob, churn, industry))
    GROUP BY panel, item
    HAVING panel != 'industry' OR clients >= 30
    QUALIFY panel != 'industry' OR row_number() OVER (PARTITION BY panel ORDER BY churn_pct DESC, item) <= 15
)
FROM items
UNION ALL SELECT 'all', NULL, count(*), 100 * sum(churn) / count(*), avg(salary) FROM client_features
UNION ALL SELECT 'filtered', NULL, count(*), 100 * sum(churned) / count(*), avg(salary) FROM passing
