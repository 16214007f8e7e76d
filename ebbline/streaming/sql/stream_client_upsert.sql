-- What the client table must hold once every row has arrived.
-- Uses: parsed_rows
SELECT
    r.customer_no, r.row_no, p.last_review_date, r.branch, r.marital_status, r.nature_client, r.partyclass,
    r.score_kyc, r.completed_file
FROM account_events r JOIN parsed_rows p ON p.row_no = r.row_no
WHERE r.customer_no IS NOT NULL AND r.account_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.customer_no ORDER BY p.last_review_date DESC NULLS LAST, r.row_no DESC) = 1
