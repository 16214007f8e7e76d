-- Each client as first exported, in reporting bands.
-- Uses: clean_events
SELECT
    customer_no, branch, partyclass, score_kyc,
    CASE WHEN year(date_of_birth) BETWEEN 1926 AND 2026 THEN 2026 - year(date_of_birth) END::INTEGER AS age,
    CASE
        WHEN age > 60 THEN '60+'
        WHEN age > 50 THEN '51-60'
        WHEN age > 40 THEN '41-50'
        WHEN age > 30 THEN '31-40'
        WHEN age > 18 THEN '18-30'
        WHEN age > 0 THEN '<18'
    END AS age_group,
    (2026 - year(cust_opening_date))::INTEGER AS tenure_years,
    list_position(['LR', 'MR', 'H1', 'H2', 'H3'], score_kyc) - 1 AS kyc_risk,
    (completed_file = 'YES')::INTEGER AS file_ok
FROM clean_events
WHERE customer_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_no ORDER BY row_no) = 1
