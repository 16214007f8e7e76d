-- The raw extract's closed rows per year of closing.
-- Uses: parsed_rows
WITH years AS (
    SELECT year(acct_close_date)::INTEGER AS close_year, count(*) AS closures
    FROM parsed_rows
    WHERE account_status = 'Closed' AND acct_close_date IS NOT NULL
    GROUP BY ALL
)
SELECT y.*, 100 * (y.closures - earlier.closures) / earlier.closures AS growth_pct
FROM years y LEFT JOIN years earlier ON earlier.close_year = y.close_year - 1
