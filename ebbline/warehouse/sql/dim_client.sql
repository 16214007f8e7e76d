-- The client dimension.
-- Uses: latest_client_events
SELECT
    printf('CLI_%0*d', length((count(*) OVER ())::VARCHAR), row_number() OVER (ORDER BY last_review_date, row_no))
        AS client_key,
    customer_no, date_of_birth, age, marital_status, nationality, residence, nature_client, partyclass, lob,
    industry, score_kyc, completed_file, cust_opening_date, last_review_date,
    (SELECT min(industry_description) FROM industry_codes WHERE regexp_replace(industry_code, '\.0$', '') = industry)
        AS industry_label
FROM latest_client_events
