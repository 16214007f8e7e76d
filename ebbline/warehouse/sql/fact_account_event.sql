-- The fact table.
-- Uses: reporting_events, dim_client, dim_account, dim_branch, dim_date, closure_keys
SELECT
    client_key,
    account_key,
    printf('PROD_%0*d', length((count(*) OVER ())::VARCHAR), row_number() OVER (ORDER BY row_no)) AS product_key,
    branch_key,
    date_key,
    closure_key,
    acct_balance, salary, amount, fixedrate, e.acct_tenure_days, client_tenure_days, nb_accounts, churn
FROM reporting_events e
LEFT JOIN dim_client USING (customer_no)
LEFT JOIN dim_account USING (account_no)
LEFT JOIN dim_branch USING (branch)
LEFT JOIN closure_keys USING (closure_reason)
LEFT JOIN dim_date ON full_date = e.acct_opening_date
