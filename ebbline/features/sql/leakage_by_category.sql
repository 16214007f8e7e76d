-- Client churn per value of each low-cardinality feature.
-- Uses: client_features
SELECT feature, item, count(*) AS clients, 100 * sum(churn) / count(*) AS churn_pct
FROM (SELECT * REPLACE (salary_missing::VARCHAR AS salary_missing) FROM client_features)
UNPIVOT INCLUDE NULLS (item FOR feature IN (
    marital_status, nature_client, partyclass, score_kyc, completed_file, lob, salary_missing
))
GROUP BY feature, item
