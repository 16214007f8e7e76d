-- The first copy of each row that has an account, parsed but not repaired.
-- Uses: parsed_rows
SELECT *, CASE WHEN birth_year >= 1926 THEN make_date(birth_year, 1, 1) END AS date_of_birth
FROM parsed_rows
WHERE account_no IS NOT NULL
    AND row_no IN (SELECT kept FROM (SELECT min(row_no) AS kept, * EXCLUDE (row_no) FROM account_events GROUP BY ALL))
