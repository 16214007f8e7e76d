-- One row per client, for the models and the dashboard.
-- Uses: reporting_events, latest_client_events
WITH totals AS (
    SELECT
        customer_no,
        avg(acct_balance) AS acct_balance,
        avg(salary) AS salary,
        coalesce(sum(amount), 0) AS amount_total,
        avg(fixedrate) AS fixedrate_mean,
        count(*) AS nb_produits,
        count(DISTINCT account_no) AS nb_comptes,
        min(churn) AS churn
    FROM reporting_events
    WHERE customer_no IS NOT NULL
    GROUP BY customer_no
),
usual_branches AS (
    SELECT customer_no, branch
    FROM reporting_events
    WHERE branch IS NOT NULL
    GROUP BY customer_no, branch
    QUALIFY row_number() OVER (PARTITION BY customer_no ORDER BY count(*) DESC, branch) = 1
)
SELECT
    t.* REPLACE (coalesce(t.salary, (SELECT median(salary) FROM totals)) AS salary),
    age, marital_status, nationality, residence, nature_client, partyclass, lob, industry, score_kyc, completed_file,
    b.branch,
    (t.salary IS NULL)::INTEGER AS salary_missing
FROM totals t
JOIN latest_client_events USING (customer_no)
LEFT JOIN usual_branches b USING (customer_no)
