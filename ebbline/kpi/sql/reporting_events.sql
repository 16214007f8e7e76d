-- Each event with its tenures, its account's status and its client's attributes.
-- Uses: clean_events, first_account_events, latest_client_events
SELECT
    e.row_no, e.customer_no, e.account_no, e.branch, e.closure_reason, e.product_line, e.product_group, e.product,
    e.acct_opening_date, e.cust_opening_date, e.acct_balance, e.salary, e.amount, e.fixedrate,
    CASE WHEN days_open >= 0 THEN days_open END::INTEGER AS acct_tenure_days,
    (DATE '2026-06-24' - e.cust_opening_date)::INTEGER AS client_tenure_days,
    a.account_status,
    (a.account_status = 'Closed')::INTEGER AS churn,
    c.age, c.marital_status, c.partyclass, c.lob, c.industry, c.score_kyc, c.completed_file, c.nb_accounts
FROM (SELECT *, coalesce(acct_close_date, DATE '2026-06-24') - acct_opening_date AS days_open FROM clean_events) e
JOIN first_account_events a ON a.account_no = e.account_no
LEFT JOIN latest_client_events c ON c.customer_no = e.customer_no
