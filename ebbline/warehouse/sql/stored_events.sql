-- What a warehouse that holds exactly this extract gives when its fact is read through its keys.
-- Uses: reporting_events
SELECT
    printf('PROD_%0*d', length((count(*) OVER ())::VARCHAR), row_number() OVER (ORDER BY row_no)) AS product_key,
    customer_no, account_no, branch, product, acct_opening_date, churn
FROM reporting_events
