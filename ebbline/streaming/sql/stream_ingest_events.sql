-- What the landed table must hold once every row has arrived.
SELECT min(row_no) AS row_no, count(*) AS copies, * EXCLUDE (row_no)
FROM account_events
WHERE account_no IS NOT NULL
GROUP BY ALL
