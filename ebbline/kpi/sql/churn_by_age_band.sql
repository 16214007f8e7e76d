-- Churn per age band.
-- Uses: reporting_events
SELECT
    CASE
        WHEN age IS NULL THEN 'Inconnu'
        WHEN age <= 30 THEN '18-30'
        WHEN age <= 40 THEN '31-40'
        WHEN age <= 50 THEN '41-50'
        WHEN age <= 60 THEN '51-60'
        ELSE '60+'
    END AS age_band,
    count(*) AS events,
    sum(churn)::BIGINT AS churned,
    100 * churned / count(*) AS churn_pct
FROM reporting_events
GROUP BY age_band
