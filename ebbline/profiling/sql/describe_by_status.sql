-- Age and balance per delivered account status.
-- Uses: parsed_rows
SELECT
    measure,
    account_status,
    count(value) AS n,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min,
    quantile_cont(value, 0.25) AS q25,
    median(value) AS median,
    quantile_cont(value, 0.75) AS q75,
    max(value) AS max
FROM (SELECT account_status, (2026 - birth_year)::DOUBLE AS age, acct_balance AS balance FROM parsed_rows)
UNPIVOT INCLUDE NULLS (value FOR measure IN (age, balance))
WHERE account_status IS NOT NULL
GROUP BY ALL
