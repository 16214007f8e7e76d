-- The outcome of all 32 checks. Each count is named 'category severity check'.
-- Uses: clean_events
WITH accounts AS (
    SELECT count(*) AS events, count(DISTINCT customer_no) AS customers, count(DISTINCT product) AS products
    FROM clean_events
    GROUP BY account_no
),
counts AS (
    SELECT
        count_if(customer_no IS NULL) AS "completeness BLOQUANT customer_no_null",
        count_if(account_no IS NULL) AS "completeness BLOQUANT account_no_null",
        count_if(account_status IS NULL) AS "completeness BLOQUANT account_status_null",
        count_if(product_line IS NULL) AS "completeness ATTENTION product_line_null",
        count_if(score_kyc IS NULL) AS "completeness ATTENTION score_kyc_null",

        count_if(account_status NOT IN ('Active', 'Closed')) AS "domain BLOQUANT account_status_domain",
        count_if(coalesce(score_kyc, '') NOT IN ('LR', 'MR', 'H1', 'H2', 'H3')) AS "domain ATTENTION score_kyc_domain",
        count_if(product_line NOT IN ('ACCOUNTS', 'LENDING', 'DEPOSITS', 'SAFE.DEPOSIT.BOX', 'SANS_LIGNE'))
            AS "domain ATTENTION product_line_domain",
        count_if(marital_status NOT IN ('M', 'C', 'D', 'V', 'INCONNU', 'NON_APPLICABLE'))
            AS "domain ATTENTION marital_status_domain",
        count_if(completed_file NOT IN ('YES', 'NO')) AS "domain ATTENTION completed_file_domain",
        count_if(regexp_full_match(coalesce(currency, ''), ' *')) AS "domain ATTENTION currency_blank",

        count_if(closed AND acct_close_date IS NULL) AS "cross_column BLOQUANT closed_without_date",
        count_if(active AND acct_close_date IS NOT NULL) AS "cross_column BLOQUANT active_with_date",
        count_if(active AND closure_reason != 'NON_FERME') AS "cross_column BLOQUANT active_with_reason",
        count_if(closed AND closure_reason = 'NON_FERME') AS "cross_column BLOQUANT closed_not_closed_reason",
        count_if(nature_client = 'PM' AND marital_status IN ('M', 'C', 'D', 'V'))
            AS "cross_column BLOQUANT company_with_marital",
        count_if(closed AND product_status = 'CURRENT') AS "cross_column ATTENTION closed_product_current",
        count_if(active AND product_status = 'CLOSE') AS "cross_column ATTENTION active_product_closed",
        count_if(salary < 0) AS "cross_column ATTENTION negative_salary",
        count_if(fixedrate > 100) AS "cross_column ATTENTION rate_above_100",
        count_if(product_line = 'DEPOSITS' AND maturitydate IS NULL) AS "cross_column INFO deposit_without_maturity",
        count_if(product_line = 'ACCOUNTS' AND amount = acct_balance) AS "cross_column INFO amount_equals_balance",

        count_if(acct_close_date < acct_opening_date) AS "temporal BLOQUANT close_before_opening",
        count_if(maturitydate < startdate) AS "temporal BLOQUANT maturity_before_start",
        count_if(date_of_birth > DATE '2026-06-24') AS "temporal BLOQUANT birth_in_future",
        count_if(date_of_birth > cust_opening_date) AS "temporal ATTENTION birth_after_relationship",
        count_if(last_review_date > next__review_date) AS "temporal ATTENTION reviews_inverted",
        count_if(acct_opening_date > DATE '2026-06-24') AS "temporal ATTENTION account_opening_in_future",
        count_if(cust_opening_date > DATE '2026-06-24') AS "temporal ATTENTION relationship_in_future",

        (SELECT sum(events) FROM accounts WHERE events > 1) AS "cardinality INFO account_repeated",
        (SELECT count(*) FROM accounts WHERE customers > 1) AS "cardinality BLOQUANT account_many_customers",
        (SELECT count(*) FROM accounts WHERE products > 1) AS "cardinality INFO account_many_products"
    FROM (SELECT *, account_status = 'Closed' AS closed, account_status = 'Active' AS active FROM clean_events)
)
SELECT
    split_part(heading, ' ', 1) AS category,
    split_part(heading, ' ', 3) AS check_name,
    split_part(heading, ' ', 2) AS severity,
    coalesce(found, 0)::BIGINT AS anomalies,
    if(anomalies = 0, 'OK', severity) AS status
FROM counts UNPIVOT INCLUDE NULLS (found FOR heading IN (COLUMNS(*)))
