-- The values that the dashboard's filters offer.
-- Uses: client_features
SELECT "filter", item, count(*) AS clients
FROM client_features UNPIVOT (item FOR "filter" IN (partyclass, lob, score_kyc))
GROUP BY ALL
