-- The size that each warehouse table must have after a load.
-- Uses: clean_events, dim_date
WITH sizes AS (
    SELECT
        count(DISTINCT customer_no) AS dim_client,
        count(DISTINCT branch) AS dim_branch,
        count(DISTINCT account_no) AS dim_account,
        count(*) AS dim_product,
        count(DISTINCT closure_reason) AS dim_closure,
        (SELECT count(*) FROM dim_date) AS dim_date,
        count(*) AS fact_account_event
    FROM clean_events
)
SELECT table_name, row_count, row_count AS distinct_keys, true AS loaded
FROM sizes UNPIVOT (row_count FOR table_name IN (COLUMNS(*)))
