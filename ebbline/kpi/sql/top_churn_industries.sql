-- The 15 industries that churn most. The rate is rounded half up in whole numbers, where halves are exact.
-- Uses: reporting_events, dim_client
WITH rates AS (
    SELECT
        industry_label,
        count(*) AS events,
        sum(churn)::BIGINT AS churned,
        (2000 * churned + count(*)) // (2 * count(*)) / 10 AS churn_pct
    FROM reporting_events JOIN dim_client USING (customer_no, industry)
    WHERE industry != '9000'
    GROUP BY industry_label
)
SELECT (row_number() OVER (ORDER BY churn_pct DESC, industry_label NULLS LAST))::INTEGER AS position, *
FROM rates
WHERE events >= 30
QUALIFY position <= 15
