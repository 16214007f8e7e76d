-- Each account's first event.
-- Uses: clean_events
SELECT * FROM clean_events QUALIFY row_number() OVER (PARTITION BY account_no ORDER BY row_no) = 1
