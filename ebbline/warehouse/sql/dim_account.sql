-- The account dimension.
-- Uses: first_account_events, latest_client_events
SELECT
    printf('ACC_%0*d', length((count(*) OVER ())::VARCHAR), row_number() OVER (ORDER BY row_no)) AS account_key,
    account_no, account_status, account_category, account_type_desc, currency, acct_opening_date, acct_close_date,
    CASE WHEN days_open >= 0 THEN days_open END::INTEGER AS acct_tenure_days,
    (SELECT nb_accounts FROM latest_client_events c WHERE c.customer_no = a.customer_no) AS nb_accounts_per_client,
    next__review_date,
    (
        SELECT min(category_description)
        FROM category_codes
        WHERE regexp_replace(category_id, '\.0$', '') = account_category
    ) AS category_label,
    (SELECT min(ccy_name) FROM currency_codes WHERE currency_code = currency) AS currency_label
FROM (
    SELECT *, coalesce(acct_close_date, DATE '2026-06-24') - acct_opening_date AS days_open FROM first_account_events
) a
