-- What the key audit must find in a sound warehouse.
-- Uses: clean_events
WITH sources AS (
    SELECT
        customer_no AS client_key,
        account_no AS account_key,
        row_no AS product_key,
        branch AS branch_key,
        closure_reason AS closure_key,
        acct_opening_date AS date_key
    FROM clean_events
),
counts AS (SELECT [count(*) - count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM sources)
SELECT
    key_name,
    0::BIGINT AS duplicate_keys,
    0::BIGINT AS orphans,
    found[1] AS null_keys,
    found[1] AS null_sources,
    found[2] AS used_keys,
    true AS ok
FROM counts UNPIVOT (found FOR key_name IN (COLUMNS(*)))
