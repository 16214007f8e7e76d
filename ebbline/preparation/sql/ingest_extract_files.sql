-- The data lines of a delivery, split into the 34 fields where they are well formed.
WITH data_lines AS (
    SELECT line_id, file_name, regexp_replace(line_text, '\r$', '') || ',' AS terminated
    FROM extract_lines
    WHERE terminated != ',' AND NOT starts_with(line_text, 'CUSTOMER_NO,')
),
split AS (
    SELECT
        line_id,
        file_name,
        regexp_full_match(terminated, '(("([^"]|"")*"|[^",][^,]*)?,){34}') AS accepted,
        if(accepted, regexp_extract_all(terminated, '("(?:[^"]|"")*"|[^,]*),', 1), NULL) AS written,
        [if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell) FOR cell IN written] AS unquoted,
        [if(cell IN ('', 'NULL', 'nan'), NULL, cell) FOR cell IN unquoted] AS f
    FROM data_lines
)
SELECT
    line_id, file_name, accepted,
    f[1] AS customer_no, f[2] AS account_no, f[3] AS branch, f[4] AS nationality, f[5] AS residence,
    f[6] AS marital_status, f[7] AS date_of_birth, f[8] AS cust_opening_date, f[9] AS nature_client,
    f[10] AS partyclass, f[11] AS lob, f[12] AS score_kyc, f[13] AS completed_file, f[14] AS last_review_date,
    f[15] AS next__review_date, f[16] AS industry, f[17] AS salary, f[18] AS account_status,
    f[19] AS acct_opening_date, f[20] AS acct_close_date, f[21] AS account_category, f[22] AS account_type_desc,
    f[23] AS currency, f[24] AS closure_reason, f[25] AS acct_balance, f[26] AS product_group,
    f[27] AS product_line, f[28] AS product, f[29] AS accountnature, f[30] AS startdate, f[31] AS maturitydate,
    f[32] AS amount, f[33] AS fixedrate, f[34] AS product_status
FROM split
