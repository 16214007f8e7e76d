-- Churn per marital status.
-- Uses: reporting_events
SELECT
    CASE marital_status
        WHEN 'M' THEN 'Marié(e)'
        WHEN 'C' THEN 'Célibataire'
        WHEN 'D' THEN 'Divorcé(e)'
        WHEN 'V' THEN 'Veuf/ve'
        ELSE 'Inconnu'
    END AS marital_label,
    count(*) AS events,
    sum(churn)::BIGINT AS churned,
    100 * churned / count(*) AS churn_pct
FROM reporting_events
GROUP BY marital_label
