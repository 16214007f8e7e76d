-- The nulls that cleaning leaves in each column.
-- Uses: clean_events
WITH audited AS (
    SELECT
        column_name,
        null_count,
        column_name IN (
            'salary', 'acct_balance', 'amount', 'startdate', 'maturitydate', 'acct_opening_date', 'acct_close_date'
        ) AS tolerated,
        null_count > 0 AND NOT tolerated AS unplanned
    FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_no))) AS "\0" FROM clean_events)
    UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
)
SELECT *, NOT bool_or(unplanned) OVER () AS all_ok FROM audited
