-- Moments, quartiles and skewness of the raw numeric fields.
-- Uses: parsed_rows
WITH numbers AS (
    SELECT *, true AS is_row
    FROM (SELECT salary, acct_balance, amount, fixedrate, birth_year::DOUBLE AS date_of_birth FROM parsed_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(value) AS n,
    100 * (count(is_row) - n) / nullif(count(is_row), 0) AS null_pct,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min,
    quantile_cont(value, 0.25) AS q25,
    median(value) AS median,
    quantile_cont(value, 0.75) AS q75,
    max(value) AS max,
    CASE WHEN min(value) < max(value) THEN skewness(value) END AS skewness
FROM unnest(['salary', 'acct_balance', 'amount', 'fixedrate', 'date_of_birth']) fields (column_name)
LEFT JOIN numbers USING (column_name)
GROUP BY column_name
