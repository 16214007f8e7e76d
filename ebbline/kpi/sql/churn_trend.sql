-- Churn per year, quarter and month of opening, beside the same period a year earlier.
-- Uses: reporting_events
WITH dated AS (
    SELECT
        churn,
        year(acct_opening_date)::INTEGER AS year,
        quarter(acct_opening_date)::INTEGER AS quarter,
        month(acct_opening_date)::INTEGER AS month
    FROM reporting_events
    WHERE acct_opening_date IS NOT NULL
),
periods AS (
    SELECT
        CASE WHEN quarter IS NULL THEN 'year' WHEN month IS NULL THEN 'quarter' ELSE 'month' END AS grain,
        year, quarter, month, count(*) AS events, sum(churn)::BIGINT AS churned
    FROM dated
    GROUP BY year, ROLLUP (quarter, month)
)
SELECT
    p.*,
    earlier.churned AS previous_churned,
    100 * (p.churned - earlier.churned) / nullif(earlier.churned, 0) AS growth_pct
FROM periods p
LEFT JOIN periods earlier
    ON earlier.year = p.year - 1
    AND earlier.quarter IS NOT DISTINCT FROM p.quarter
    AND earlier.month IS NOT DISTINCT FROM p.month
