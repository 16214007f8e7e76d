-- The birth years before 1900.
-- Uses: parsed_rows
SELECT birth_year, count(*) AS row_count, count(DISTINCT customer_no) AS customers
FROM parsed_rows
WHERE birth_year < 1900
GROUP BY ALL
