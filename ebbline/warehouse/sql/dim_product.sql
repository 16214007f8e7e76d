-- The product dimension, one row per event.
-- Uses: clean_events
SELECT
    printf('PROD_%0*d', length((count(*) OVER ())::VARCHAR), row_number() OVER (ORDER BY row_no)) AS product_key,
    product_group, product_line, product, accountnature, fixedrate, startdate, maturitydate, product_status, amount,
    list_position(['ACCOUNTS', 'SAFE.DEPOSIT.BOX', 'LENDING', 'DEPOSITS'], product_line) - 1 AS product_line_risk
FROM clean_events
