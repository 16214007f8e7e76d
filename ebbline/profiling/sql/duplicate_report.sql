-- Exact repeats and repeated customer-account pairs.
WITH repeated AS (SELECT count(*) AS n FROM account_events GROUP BY customer_no, account_no HAVING n > 1),
totals AS (
    SELECT
        count(*) AS row_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM account_events)) AS strict_duplicates
    FROM account_events
)
SELECT
    *,
    100 * strict_duplicates / nullif(row_count, 0) AS strict_pct,
    (SELECT count(*) FROM repeated) AS repeated_pairs,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM repeated) AS rows_in_repeated_pairs
FROM totals
