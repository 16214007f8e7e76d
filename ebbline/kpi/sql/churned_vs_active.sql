-- Five measures among churned and among active events.
-- Uses: reporting_events
WITH measured AS (
    SELECT
        churn,
        acct_balance AS balance,
        salary,
        client_tenure_days / 365 AS tenure_years,
        2026 - year(cust_opening_date) AS tenure_calendar_years,
        acct_balance / nullif(salary + 1, 0) AS balance_salary_ratio
    FROM reporting_events
),
means AS (
    SELECT [
        avg(COLUMNS(* EXCLUDE (churn))) FILTER (churn = 1), avg(COLUMNS(* EXCLUDE (churn))) FILTER (churn = 0)
    ] AS "\0"
    FROM measured
)
SELECT measure, sides[1] AS mean_churned, sides[2] AS mean_active, sides[1] - sides[2] AS gap
FROM means UNPIVOT (sides FOR measure IN (COLUMNS(*)))
