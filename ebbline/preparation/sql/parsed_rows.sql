-- Every row of the extract, with its fields read as typed values.
WITH spelled_out AS (
    SELECT * REPLACE (
        regexp_replace(startdate, '^1([0-9]{6})(\.0)?$', '20\1') AS startdate,
        regexp_replace(maturitydate, '^1([0-9]{6})(\.0)?$', '20\1') AS maturitydate
    )
    FROM account_events
)
SELECT
    row_no, customer_no, account_no, trim(branch, ' ') AS branch, nationality, residence, marital_status,
    nature_client, partyclass, score_kyc, completed_file, account_status, account_type_desc, currency,
    closure_reason, product_group, product_line, product, accountnature, product_status,
    regexp_replace(COLUMNS('^(lob|industry|account_category)$'), '\.0$', '') AS "\0",
    TRY_CAST(
        regexp_extract(COLUMNS('^(salary|acct_balance|amount|fixedrate)$'), '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE
    ) AS "\0",
    CASE
        WHEN regexp_extract(COLUMNS('^.*date$'), '^([0-9]{4})[0-9]{4}(\.0)?$', 1) BETWEEN '1678' AND '2261'
        THEN try_strptime(left(COLUMNS('^.*date$'), 8), '%Y%m%d')::DATE
    END AS "\0",
    CASE
        WHEN regexp_extract(date_of_birth, '^([0-9]{4})(\.0)?$', 1) BETWEEN '0000' AND '2261'
        THEN TRY_CAST(left(date_of_birth, 4) AS INTEGER)
    END AS birth_year
FROM spelled_out
