-- Each customer's most recently reviewed event, with their age and number of accounts.
-- Uses: clean_events
SELECT
    *,
    CASE WHEN year(date_of_birth) BETWEEN 1926 AND 2026 THEN 2026 - year(date_of_birth) END::INTEGER AS age,
    count(DISTINCT account_no) OVER (PARTITION BY customer_no) AS nb_accounts
FROM clean_events
WHERE customer_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_no ORDER BY last_review_date DESC, row_no DESC) = 1
