-- The events with every cleaning rule applied.
-- Uses: typed_events
WITH modes AS (
    SELECT field, value
    FROM typed_events UNPIVOT (value FOR field IN (
        score_kyc, currency, nationality, residence, nature_client, account_category, account_type_desc
    ))
    GROUP BY field, value
    QUALIFY row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) = 1
),
medians AS (
    SELECT field, DATE '1970-01-01' + floor(median(value - DATE '1970-01-01'))::INTEGER AS value
    FROM typed_events UNPIVOT (value FOR field IN (
        date_of_birth, cust_opening_date, last_review_date, next__review_date
    ))
    GROUP BY field
)
SELECT
    row_no,
    customer_no,
    account_no,
    branch,
    coalesce(nationality, (SELECT value FROM modes WHERE field = 'nationality')) AS nationality,
    coalesce(residence, (SELECT value FROM modes WHERE field = 'residence')) AS residence,
    if(nature_client = 'PM', 'NON_APPLICABLE', coalesce(marital_status, 'INCONNU')) AS marital_status,
    coalesce(date_of_birth, (SELECT value FROM medians WHERE field = 'date_of_birth')) AS date_of_birth,
    coalesce(cust_opening_date, (SELECT value FROM medians WHERE field = 'cust_opening_date')) AS cust_opening_date,
    coalesce(nature_client, (SELECT value FROM modes WHERE field = 'nature_client')) AS nature_client,
    partyclass,
    lob,
    coalesce(score_kyc, (SELECT value FROM modes WHERE field = 'score_kyc')) AS score_kyc,
    coalesce(completed_file, 'NO') AS completed_file,
    coalesce(last_review_date, (SELECT value FROM medians WHERE field = 'last_review_date')) AS last_review_date,
    coalesce(next__review_date, (SELECT value FROM medians WHERE field = 'next__review_date')) AS next__review_date,
    coalesce(industry, 'INCONNU') AS industry,
    CASE WHEN salary <= (SELECT quantile_cont(salary, 0.999) FROM typed_events) THEN salary END AS salary,
    coalesce(account_status, 'Active') AS account_status,
    if(acct_opening_date > acct_close_date, NULL, acct_opening_date) AS acct_opening_date,
    acct_close_date,
    coalesce(account_category, (SELECT value FROM modes WHERE field = 'account_category')) AS account_category,
    coalesce(account_type_desc, (SELECT value FROM modes WHERE field = 'account_type_desc')) AS account_type_desc,
    coalesce(currency, (SELECT value FROM modes WHERE field = 'currency')) AS currency,
    coalesce(
        closure_reason, CASE account_status WHEN 'Active' THEN 'NON_FERME' WHEN 'Closed' THEN 'INCONNUE' END
    ) AS closure_reason,
    acct_balance,
    coalesce(product_group, 'SANS_PRODUIT') AS product_group,
    coalesce(product_line, 'SANS_LIGNE') AS product_line,
    coalesce(product, 'SANS_PRODUIT') AS product,
    coalesce(accountnature, 'SANS_PRODUIT') AS accountnature,
    if(startdate > maturitydate, NULL, startdate) AS startdate,
    maturitydate,
    if(product_group IN ('LENDING', 'DEPOSITS'), amount, coalesce(amount, 0)) AS amount,
    coalesce(fixedrate, 0) AS fixedrate,
    coalesce(product_status, 'NON_APPLICABLE') AS product_status
FROM typed_events
