-- Churn and salaries under every combination of age band, marital status, compliance score and segment.
-- Uses: reporting_events
WITH profiled AS (
    SELECT
        *,
        CASE
            WHEN age IS NULL THEN 'Inconnu'
            WHEN age <= 30 THEN '18-30'
            WHEN age <= 40 THEN '31-40'
            WHEN age <= 50 THEN '41-50'
            WHEN age <= 60 THEN '51-60'
            ELSE '60+'
        END AS age_band,
        CASE marital_status
            WHEN 'M' THEN 'Marié(e)'
            WHEN 'C' THEN 'Célibataire'
            WHEN 'D' THEN 'Divorcé(e)'
            WHEN 'V' THEN 'Veuf/ve'
            ELSE 'Inconnu'
        END AS marital_label
    FROM reporting_events
)
SELECT
    grouping(age_band, marital_label, score_kyc, partyclass)::INTEGER AS rolled_up,
    age_band, marital_label, score_kyc, partyclass,
    count(*) AS events,
    sum(churn)::BIGINT AS churned,
    100 * churned / count(*) AS churn_pct,
    avg(salary) FILTER (churn = 1) AS mean_salary_churned,
    avg(salary) FILTER (churn = 0) AS mean_salary_active
FROM profiled
GROUP BY CUBE (age_band, marital_label, score_kyc, partyclass)
HAVING count(*) > 0
